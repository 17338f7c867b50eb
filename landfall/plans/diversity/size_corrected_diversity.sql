-- Each port's concentration, with the pairs of a traveller and themselves taken out.
-- uses: port_profile
SELECT port, total_immigrants, origins_diversity,
       (total_immigrants * origins_diversity - 1) / nullif(total_immigrants - 1, 0) AS corrected_diversity
FROM port_profile

-- Analysis rows that come from an airport outside the United States.
-- uses: clean_cities, port_profile
SELECT port, coalesce(nullif(iso_country, ''), string_split(iso_region, '-')[1]) AS country, city, state,
       total_immigrants AS n_travellers, count(*) AS n_analysis_rows
FROM airports
JOIN clean_cities ON state = string_split(iso_region, '-')[2] AND city = municipality
JOIN port_profile ON port = iata_code
WHERE country <> 'US'
GROUP BY ALL

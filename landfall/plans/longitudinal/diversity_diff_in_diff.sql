-- Mean changes of treated and control ports, and their difference.
-- uses: port_changes
SELECT outcome, count(*) FILTER (treated) AS n_treated, count(*) FILTER (NOT treated) AS n_control,
       avg(change) FILTER (treated) AS treated_change,
       avg(change) FILTER (NOT treated) AS control_change,
       treated_change - control_change AS effect,
       sqrt(var_samp(change) FILTER (treated) / n_treated
            + var_samp(change) FILTER (NOT treated) / n_control) AS std_error
FROM (
    SELECT outcome, treated, if(outcome = 'origins_diversity', origins_change, size_change) AS change
    FROM (VALUES ('origins_diversity'), ('log_total_immigrants')) outcomes (outcome)
    LEFT JOIN port_changes ON true
)
GROUP BY outcome

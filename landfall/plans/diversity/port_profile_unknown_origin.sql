-- Each port's concentration with unknown origins as one category, and without them.
-- uses: entries, port_profile
WITH counts AS (
    SELECT port, CASE WHEN code IS NULL THEN origin END AS category, count(*) AS n
    FROM entries LEFT JOIN invalid_origins ON code = origin
    WHERE visa = 1 AND age IS NOT NULL AND port IS NOT NULL
    GROUP BY ALL
)
SELECT port, sum(n)::BIGINT AS n_entries,
       coalesce(sum(n) FILTER (category IS NULL), 0)::BIGINT AS n_unknown,
       sum(pow(n, 2)) / pow(sum(n), 2) AS diversity_with_unknown,
       min(origins_diversity) AS origins_diversity
FROM counts LEFT JOIN port_profile USING (port)
GROUP BY port

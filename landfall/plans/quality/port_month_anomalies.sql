-- Each port's travellers in every month, against the count that independence would give.
-- uses: travellers
WITH counts AS (
    SELECT port, year, month, count(*) AS n
    FROM travellers
    WHERE port IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT port, year, month, coalesce(n, 0) AS n_travellers,
           sum(n) OVER (PARTITION BY port) * sum(n) OVER (PARTITION BY year, month)
               / sum(n) OVER () AS expected
    FROM (SELECT DISTINCT port FROM counts)
    JOIN (SELECT DISTINCT year, month FROM counts) ON true
    LEFT JOIN counts USING (port, year, month)
)
SELECT *, CASE WHEN abs(n_travellers - expected) <= greatest(5 * sqrt(expected), 5) THEN 'normal'
               WHEN n_travellers > expected THEN 'high' ELSE 'low' END AS status
FROM cells

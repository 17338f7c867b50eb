-- Days stayed, by origin and year.
-- uses: travellers
SELECT origin, year, count(*) AS n_travellers, count(days) AS n_stays,
       count(*) - count(departed_on) AS n_no_departure, avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM (
    SELECT *, CASE WHEN departed_on >= arrived_on THEN (departed_on - arrived_on)::INTEGER END AS days
    FROM travellers
)
GROUP BY origin, year

-- Port profiles recomputed from the merged travellers, next to the earlier totals.
-- uses: port_profile, merged_travellers
WITH merged AS (
    SELECT port, count(*) AS total_immigrants, avg(of_origin) / count(*) AS origins_diversity,
           list(age ORDER BY age)[(count(*) + 1) // 2] AS immigrants_median_age
    FROM (SELECT *, count(*) OVER (PARTITION BY port, origin) AS of_origin FROM merged_travellers)
    WHERE port IS NOT NULL
    GROUP BY port
)
SELECT port, coalesce(port_profile.total_immigrants, 0) AS total_before,
       coalesce(merged.total_immigrants, 0) AS total_immigrants, merged.origins_diversity,
       merged.immigrants_median_age
FROM port_profile FULL JOIN merged USING (port)

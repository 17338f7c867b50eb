-- Volume, origin concentration and lower median age per port. The mean over travellers of their
-- own origin's share equals the sum of squared shares.
-- uses: travellers, port_origin_counts
SELECT port, count(*) AS total_immigrants, avg(share) AS origins_diversity,
       list(age ORDER BY age)[(count(*) + 1) // 2] AS immigrants_median_age
FROM travellers JOIN port_origin_counts USING (port, origin)
GROUP BY port

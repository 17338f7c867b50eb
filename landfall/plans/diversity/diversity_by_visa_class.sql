-- The port profile of each visa class.
-- uses: entries
SELECT port, visa, count(*) AS total_immigrants, count(*) / min(at_port) AS port_share,
       avg(of_origin) / count(*) AS origins_diversity,
       list(age ORDER BY age)[(count(*) + 1) // 2] AS immigrants_median_age
FROM (
    SELECT *, count(*) OVER (PARTITION BY port) AS at_port,
           count(*) OVER (PARTITION BY port, visa, origin) AS of_origin
    FROM entries
    WHERE port IS NOT NULL AND age IS NOT NULL AND origin IS NOT NULL
      AND origin NOT IN (SELECT code FROM invalid_origins)
)
GROUP BY port, visa

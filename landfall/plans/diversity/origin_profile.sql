-- Each origin's spread over ports, median age and share residing elsewhere.
-- uses: travellers
SELECT origin, count(*) AS n_travellers, list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age,
       count(DISTINCT port) AS n_ports,
       avg(on_route) FILTER (port IS NOT NULL) / count(port) AS port_concentration,
       avg((residence <> origin)::INTEGER) FILTER (code IS NULL) AS share_residing_elsewhere
FROM (SELECT *, count(*) OVER (PARTITION BY origin, port) AS on_route FROM travellers)
LEFT JOIN invalid_origins ON code = residence
GROUP BY origin

-- The Herfindahl index of each port's origin counts, the null port included.
-- uses: travellers
SELECT port, count(*) AS n_origins, sum(pow(n, 2)) / pow(sum(n), 2) AS origins_diversity
FROM (SELECT port, count(*) AS n FROM travellers GROUP BY port, origin)
GROUP BY port

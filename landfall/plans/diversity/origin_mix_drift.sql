-- The distance between a port's origin shares in consecutive years: one minus their overlap.
-- uses: travellers
WITH shares AS (
    SELECT port, year, origin, count(*) / sum(count(*)) OVER (PARTITION BY port, year) AS share
    FROM travellers
    GROUP BY port, year, origin
), sizes AS (
    SELECT port, year, count(*) AS n_origins FROM shares GROUP BY port, year
)
SELECT later.port, later.year,
       1 - sum(least(later.share, coalesce(earlier.share, 0))) AS drift,
       count(*) - count(earlier.origin) AS n_new_origins,
       min(n_origins) - count(earlier.origin) AS n_lost_origins
FROM shares later
JOIN sizes ON sizes.port = later.port AND sizes.year = later.year::BIGINT - 1
LEFT JOIN shares earlier
       ON earlier.port = later.port AND earlier.year = sizes.year AND earlier.origin = later.origin
GROUP BY later.port, later.year

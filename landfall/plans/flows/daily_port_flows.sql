-- Arrivals and departures per port and day, with a seven-day sum of arrivals.
-- uses: travellers
SELECT port, day, count(*) FILTER (step = 1) AS n_arrivals,
       count(*) FILTER (step = -1) AS n_departures, sum(step)::BIGINT AS net_flow,
       sum(count(*) FILTER (step = 1)) OVER week::BIGINT AS arrivals_7d
FROM (
    SELECT port, arrived_on AS day, 1 AS step FROM travellers WHERE arrived_on IS NOT NULL
    UNION ALL
    SELECT port, departed_on, -1 FROM travellers
    WHERE departed_on >= coalesce(arrived_on, departed_on)
)
GROUP BY port, day
WINDOW week AS (PARTITION BY port ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)

-- Business movements per day and port: accepted, rejected, or too late for the dashboard.
-- uses: deliveries
SELECT day, port,
       count(*) FILTER (NOT late AND usable AND msg_type = 'arrival') AS n_arrivals,
       count(*) FILTER (NOT late AND usable AND msg_type = 'departure') AS n_departures,
       count(*) FILTER (NOT late AND NOT usable) AS n_rejected,
       count(*) FILTER (late) AS n_late
FROM (
    SELECT DISTINCT *, event_time::DATE AS day, received_at >= day + INTERVAL 31 HOURS AS late,
           age IS NOT NULL AND origin IS NOT NULL AND code IS NULL AS usable
    FROM deliveries LEFT JOIN invalid_origins ON code = origin
    WHERE visa = 1 AND msg_type IN ('arrival', 'departure')
)
GROUP BY day, port

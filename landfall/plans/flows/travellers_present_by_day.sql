-- Travellers present on each day of 2016, by testing every stay against every day.
-- uses: travellers
SELECT port, day,
       count(*) FILTER (arrived_on <= day AND departed_on > day) AS n_present,
       count(*) FILTER (arrived_on <= day AND departed_on IS NULL) AS n_no_departure
FROM (
    SELECT port, arrived_on, departed_on, DATE '2016-01-01' + unnest(range(366))::INTEGER AS day
    FROM travellers
    WHERE port IS NOT NULL AND coalesce(departed_on, arrived_on) >= arrived_on
)
GROUP BY port, day

-- Travellers per known port and origin, with their share of the port.
-- uses: travellers
SELECT port, origin, count(*) AS n_travellers,
       count(*) / sum(count(*)) OVER (PARTITION BY port) AS share
FROM travellers
WHERE port IS NOT NULL
GROUP BY port, origin

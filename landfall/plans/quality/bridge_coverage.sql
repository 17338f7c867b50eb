-- What each port matches on its way through airports to cities.
-- uses: travellers, clean_airports, port_city_table
SELECT *, CASE WHEN port IS NULL THEN 'no_port' WHEN n_airport_rows = 0 THEN 'no_airport'
               WHEN n_cities = 0 THEN 'no_city' WHEN n_airport_rows > 1 THEN 'ambiguous'
               ELSE 'linked' END AS status
FROM (
    SELECT port, n_travellers,
           (SELECT count(*) FROM clean_airports WHERE iata_code = p.port) AS n_airport_rows,
           (SELECT count(DISTINCT [city, state]) FROM port_city_table t WHERE t.port = p.port)
               AS n_cities,
           (SELECT count(*) FROM port_city_table t WHERE t.port = p.port) AS n_analysis_rows
    FROM (SELECT port, count(*) AS n_travellers FROM travellers GROUP BY port) p
)

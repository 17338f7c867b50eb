-- The share of each port's travellers who are bound for its own state.
-- uses: travellers, clean_cities, port_city_table
SELECT port, state, count(*) AS n_travellers, count(*) FILTER (known) AS n_known_destination,
       avg((destination = state)::INTEGER) FILTER (known) AS share_in_state,
       avg(on_route) FILTER (known) / n_known_destination AS destination_concentration
FROM (
    SELECT port, destination, destination IN (SELECT state FROM clean_cities) AS known,
           count(*) OVER (PARTITION BY port, destination) AS on_route
    FROM travellers
    WHERE port IS NOT NULL
)
LEFT JOIN (SELECT port, min(state) AS state FROM port_city_table GROUP BY port) USING (port)
GROUP BY port, state

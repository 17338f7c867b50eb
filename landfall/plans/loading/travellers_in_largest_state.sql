-- The travellers of 2016 at ports in the state with the most city rows.
-- uses: travellers, clean_cities, clean_airports
SELECT cicid, year, month, port, origin, age, gender
FROM travellers
WHERE year = 2016 AND port IN (
    SELECT iata_code
    FROM clean_airports
    WHERE region = (SELECT state FROM clean_cities GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)
)

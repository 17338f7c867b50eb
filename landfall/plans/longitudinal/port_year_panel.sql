-- Yearly port profiles next to the same year's profile of the port's city.
-- uses: travellers, clean_airports, city_year_profile
WITH ports AS (
    SELECT port, year, count(*) AS total_immigrants, avg(of_origin) / count(*) AS origins_diversity,
           list(age ORDER BY age)[(count(*) + 1) // 2] AS immigrants_median_age
    FROM (SELECT *, count(*) OVER (PARTITION BY port, year, origin) AS of_origin FROM travellers)
    WHERE port IS NOT NULL AND year IS NOT NULL
    GROUP BY port, year
), homes AS (
    SELECT iata_code AS port, city, state
    FROM clean_airports JOIN city_year_profile ON state = region AND city = municipality
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY state, city) = 1
)
SELECT ports.*, city, state, race_diversity, residents_median_age
FROM ports LEFT JOIN homes USING (port) LEFT JOIN city_year_profile USING (year, city, state)

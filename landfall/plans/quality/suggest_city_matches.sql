-- The nearest city within two edits for each port's unmatched airport town.
-- uses: clean_airports, clean_cities, port_profile
WITH unmatched AS (
    SELECT DISTINCT port, region, municipality
    FROM clean_airports
    JOIN port_profile ON port = iata_code
    ANTI JOIN clean_cities ON state = region AND city = municipality
), near AS (
    SELECT region, municipality, city,
           levenshtein(strip_accents(lower(trim(municipality, ' '))),
                       strip_accents(lower(trim(city, ' '))))::INTEGER AS distance
    FROM unmatched JOIN clean_cities ON state = region
    WHERE distance <= 2
)
SELECT port, region, municipality, first(city ORDER BY distance, city) AS suggested_city,
       min(distance) AS distance
FROM unmatched LEFT JOIN near USING (region, municipality)
GROUP BY port, region, municipality

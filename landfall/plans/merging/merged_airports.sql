-- The airport table after a newer edition has replaced the rows of its codes.
-- uses: clean_airports, airport_csv_rows
WITH edition AS (
    SELECT iata_code, string_split(iso_region, '-')[2] AS region, municipality
    FROM airport_csv_rows
    WHERE iata_code IS NOT NULL AND region IS NOT NULL AND municipality IS NOT NULL
), earlier AS (
    SELECT iata_code, list_sort(list(DISTINCT [region, municipality])) AS had
    FROM clean_airports GROUP BY iata_code
), later AS (
    SELECT iata_code, list_sort(list(DISTINCT [region, municipality])) AS has
    FROM edition GROUP BY iata_code
)
SELECT iata_code, place[1] AS region, place[2] AS municipality,
       CASE WHEN had IS NULL THEN 'added' WHEN has IS NULL THEN 'retained'
            WHEN had = has THEN 'unchanged' ELSE 'changed' END AS change
FROM (SELECT *, unnest(coalesce(has, had)) AS place FROM earlier FULL JOIN later USING (iata_code))

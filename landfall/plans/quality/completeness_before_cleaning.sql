-- Rows, values and nulls of the lake's columns before any row is dropped.
-- uses: entries
SELECT table_name, column_name, n_rows, n_valid, n_rows - n_valid AS n_null
FROM (
    SELECT 'immigrants' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT cicid, year, month, port, origin, age, gender FROM entries WHERE visa = 1)
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, count(*) AS n_rows, count(nullif(COLUMNS(*), ''))
    FROM (SELECT * EXCLUDE (state_name, household_size)
                   RENAME (state_code AS state, race_count AS count) FROM cities)
    UNION ALL BY NAME
    SELECT 'airports' AS table_name, count(*) AS n_rows, count(nullif(iata_code, '')) AS iata_code,
           count(string_split(iso_region, '-')[2]) AS region,
           count(nullif(municipality, '')) AS municipality
    FROM airports
)
UNPIVOT (n_valid FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))

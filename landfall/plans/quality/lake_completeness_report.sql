-- Rows and non-null values of every lake column.
-- uses: travellers, clean_cities, clean_airports
SELECT table_name, column_name, n_rows, n_valid
FROM (
    SELECT 'immigrants' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT cicid, year, month, port, origin, age, gender FROM travellers)
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM clean_cities
    UNION ALL BY NAME
    SELECT 'airports' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM clean_airports
)
UNPIVOT (n_valid FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))

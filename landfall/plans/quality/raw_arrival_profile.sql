-- Rows, values, distinct values and range of nine raw columns in each month.
-- uses: arrival_values
SELECT year, month, column_name, count(*) AS n_rows, count(value) AS n_valid,
       count(DISTINCT value) AS n_distinct,
       min(try_cast(value AS BIGINT)) FILTER (column_name NOT IN ('i94port', 'gender')) AS min_value,
       max(try_cast(value AS BIGINT)) FILTER (column_name NOT IN ('i94port', 'gender')) AS max_value
FROM (
    SELECT i94yr AS year, i94mon AS month,
           COLUMNS('^(cicid|i94(cit|res|port|bir|visa)|arrdate|depdate|gender)$')::VARCHAR
    FROM arrival_values
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
GROUP BY year, month, column_name

-- Distinct values, null being one, and duplicates of four lake columns.
-- uses: travellers, clean_cities, clean_airports
SELECT table_name, column_name, n_distinct, n_rows - n_distinct AS n_duplicates,
       n_rows > n_distinct AS has_duplicates
FROM (
    SELECT 'immigrants', 'port', count(*), count(DISTINCT [port]) FROM travellers
    UNION ALL SELECT 'immigrants', 'cicid', count(*), count(DISTINCT [cicid]) FROM travellers
    UNION ALL SELECT 'airports', 'iata_code', count(*), count(DISTINCT iata_code) FROM clean_airports
    UNION ALL SELECT 'cities', 'city', count(*), count(DISTINCT city) FROM clean_cities
) counts (table_name, column_name, n_rows, n_distinct)

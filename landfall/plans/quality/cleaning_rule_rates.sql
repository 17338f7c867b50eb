-- The share of raw rows that each cleaning rule matches.
-- uses: entries, travellers, clean_cities, clean_airports
WITH business AS (SELECT * FROM entries LEFT JOIN invalid_origins ON code = origin WHERE visa = 1)
SELECT *, n_matching / nullif(n_rows, 0) AS rate
FROM (
    SELECT 'invalid_origin', count(*), count(code) FROM business
    UNION ALL SELECT 'null_origin', count(*), count(*) - count(origin) FROM business
    UNION ALL SELECT 'null_age', count(*), count(*) - count(age) FROM business
    UNION ALL SELECT 'kept_travellers', count(*), (SELECT count(*) FROM travellers) FROM business
    UNION ALL SELECT 'complete_cities', count(*), (SELECT count(*) FROM clean_cities) FROM cities
    UNION ALL
    SELECT 'complete_airports', count(*), (SELECT count(*) FROM clean_airports) FROM airports
) counts (rule, n_rows, n_matching)

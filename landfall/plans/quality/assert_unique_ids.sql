-- Repeats of the supposed identifiers.
-- uses: travellers, clean_airports
SELECT table_name, key_columns, n_repeated_keys, coalesce(surplus, 0)::BIGINT AS n_extra_rows,
       n_repeated_keys = 0 AS passed
FROM (
    SELECT 'immigrants', 'cicid', count(*), sum(n - 1)
    FROM (SELECT count(*) AS n FROM travellers GROUP BY cicid HAVING n > 1)
    UNION ALL
    SELECT 'immigrants', 'year,month,cicid', count(*), sum(n - 1)
    FROM (SELECT count(*) AS n FROM travellers GROUP BY year, month, cicid HAVING n > 1)
    UNION ALL
    SELECT 'airports', 'iata_code', count(*), sum(n - 1)
    FROM (SELECT count(*) AS n FROM clean_airports GROUP BY iata_code HAVING n > 1)
) repeats (table_name, key_columns, n_repeated_keys, surplus)

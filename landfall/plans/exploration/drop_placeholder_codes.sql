-- Counts of airport codes and business ages, without nulls and placeholders.
-- uses: entries
SELECT 'iata_code' AS column_name, iata_code AS value, count(*) AS n_rows
FROM airports
WHERE iata_code NOT IN ('', 'empty-value')
GROUP BY iata_code
UNION ALL
SELECT 'i94bir', age::VARCHAR, count(*) FROM entries WHERE visa = 1 AND age IS NOT NULL GROUP BY age

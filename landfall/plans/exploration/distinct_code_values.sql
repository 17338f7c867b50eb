-- The distinct values of the code columns, as text.
-- uses: arrival_values
SELECT 'iata_code' AS column_name, nullif(iata_code, '') AS value FROM airports
UNION SELECT 'i94port', i94port FROM arrival_values
UNION SELECT 'i94cit', i94cit::VARCHAR FROM arrival_values
UNION SELECT 'i94res', i94res::VARCHAR FROM arrival_values
UNION SELECT 'i94visa', i94visa::VARCHAR FROM arrival_values
UNION SELECT 'gender', gender FROM arrival_values

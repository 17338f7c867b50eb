-- Business entries that cleaning rejects, with the first reason that applies.
-- uses: entries
SELECT cicid, year, month, port, origin, age, gender,
       CASE WHEN origin IS NULL THEN 'null_origin'
            WHEN code IS NOT NULL THEN 'invalid_origin'
            WHEN age IS NULL THEN 'null_age' END AS reason
FROM entries LEFT JOIN invalid_origins ON code = origin
WHERE visa = 1 AND reason IS NOT NULL

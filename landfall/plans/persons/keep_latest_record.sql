-- The most recently filed traveller of each full record key, and all without one.
-- uses: travellers
SELECT cicid, year, month, port, origin, age, gender, filed_on
FROM travellers
QUALIFY year IS NULL OR month IS NULL OR cicid IS NULL OR row_number() OVER (
    PARTITION BY year, month, cicid
    ORDER BY filed_on DESC, port DESC, origin DESC, age DESC, gender DESC
) = 1

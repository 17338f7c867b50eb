-- The greatest traveller row of each record number, and how many rows shared the number.
-- uses: travellers
SELECT cicid, year, month, port, origin, age, gender, count(*) OVER (PARTITION BY cicid) AS n_rows
FROM travellers
QUALIFY row_number() OVER (
    PARTITION BY cicid ORDER BY year DESC, month DESC, port DESC, origin DESC, age DESC, gender DESC
) = 1

-- Differences between numbers of distinct values across the lake tables.
-- uses: travellers, clean_cities, clean_airports
SELECT comparison, n_left, n_right, n_left - n_right AS gap, sign(gap) = expected AS as_expected
FROM (
    SELECT 'ports_minus_airport_codes', -1, (SELECT count(DISTINCT [port]) FROM travellers),
           (SELECT count(DISTINCT iata_code) FROM clean_airports)
    UNION ALL
    SELECT 'cities_minus_municipalities', 1, (SELECT count(DISTINCT city) FROM clean_cities),
           (SELECT count(DISTINCT municipality) FROM clean_airports)
) counts (comparison, expected, n_left, n_right)

-- The complete rows of the analysis table as arrays.
-- uses: port_city_table
SELECT port, city, state,
       [race_diversity, residents_median_age, total_immigrants, origins_diversity,
        immigrants_median_age]::DOUBLE[] AS features
FROM port_city_table
WHERE race_diversity IS NOT NULL AND residents_median_age IS NOT NULL

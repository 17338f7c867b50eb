-- The Pearson matrix with one profile row per city.
-- uses: feature_pairs, clean_airports, city_profile, port_profile
WITH per_city AS (
    SELECT city, state, min(race_diversity) AS race_diversity, min(residents_median_age) AS age
    FROM city_profile
    GROUP BY city, state
), vectors AS (
    SELECT [race_diversity, age, total_immigrants, origins_diversity,
            immigrants_median_age]::DOUBLE[] AS features
    FROM clean_airports
    JOIN per_city ON state = region AND city = municipality
    JOIN port_profile ON port = iata_code
    WHERE race_diversity IS NOT NULL AND age IS NOT NULL
)
SELECT feature_x, feature_y,
       CASE WHEN x = y THEN 1
            WHEN min(features[x]) < max(features[x]) AND min(features[y]) < max(features[y])
            THEN corr(features[x], features[y]) END AS r,
       count(features) AS n_rows
FROM feature_pairs LEFT JOIN vectors ON true
GROUP BY x, y, feature_x, feature_y

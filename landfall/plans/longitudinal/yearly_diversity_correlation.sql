-- The Pearson matrix of the five features in each year.
-- uses: feature_pairs, port_year_panel
WITH vectors AS (
    SELECT year, [race_diversity, residents_median_age, total_immigrants, origins_diversity,
                  immigrants_median_age]::DOUBLE[] AS features
    FROM port_year_panel
    WHERE race_diversity IS NOT NULL AND residents_median_age IS NOT NULL
)
SELECT year, feature_x, feature_y,
       CASE WHEN x = y THEN 1
            WHEN min(features[x]) < max(features[x]) AND min(features[y]) < max(features[y])
            THEN corr(features[x], features[y]) END AS r,
       count(*) AS n_ports
FROM feature_pairs JOIN vectors ON true
GROUP BY year, x, y, feature_x, feature_y

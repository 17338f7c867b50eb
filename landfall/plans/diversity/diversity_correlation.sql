-- The Pearson matrix of the five features.
-- uses: feature_pairs, feature_vectors
SELECT feature_x, feature_y,
       CASE WHEN x = y THEN 1
            WHEN min(features[x]) < max(features[x]) AND min(features[y]) < max(features[y])
            THEN corr(features[x], features[y]) END AS r,
       count(features) AS n_rows
FROM feature_pairs LEFT JOIN feature_vectors ON true
GROUP BY x, y, feature_x, feature_y

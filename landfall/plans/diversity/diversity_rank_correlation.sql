-- The Spearman matrix of the five features; ties share the mean of their ranks.
-- uses: feature_pairs, feature_vectors
WITH cells AS (
    SELECT line, unnest(range(5)) AS feature, round(unnest(features), 9) AS value
    FROM (SELECT row_number() OVER () AS line, features FROM feature_vectors)
), ranks AS (
    SELECT line, feature, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM cells
    WINDOW ascending AS (PARTITION BY feature ORDER BY value)
), vectors AS (
    SELECT list(mean_rank ORDER BY feature) AS features FROM ranks GROUP BY line
)
SELECT feature_x, feature_y,
       CASE WHEN x = y THEN 1
            WHEN min(features[x]) < max(features[x]) AND min(features[y]) < max(features[y])
            THEN corr(features[x], features[y]) END AS r,
       count(features) AS n_rows
FROM feature_pairs LEFT JOIN vectors ON true
GROUP BY x, y, feature_x, feature_y

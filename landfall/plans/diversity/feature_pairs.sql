-- The 25 cells of a correlation matrix, with the positions of their features in a vector.
SELECT cell // 5 + 1 AS x, cell % 5 + 1 AS y, names[x] AS feature_x, names[y] AS feature_y
FROM (
    SELECT unnest(range(25)) AS cell,
           ['race_diversity', 'residents_median_age', 'total_immigrants', 'origins_diversity',
            'immigrants_median_age'] AS names
)

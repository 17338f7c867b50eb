-- Race concentration and median age, once per city row.
-- uses: clean_cities
SELECT city, state,
       sum(pow(count, 2)) OVER place / nullif(pow(sum(count) OVER place, 2), 0) AS race_diversity,
       median_age AS residents_median_age
FROM clean_cities
WINDOW place AS (PARTITION BY city, state)

-- Whether each city's rows agree and add up.
-- uses: clean_cities
SELECT city, state, count(*) AS n_rows, count(DISTINCT race) AS n_races,
       greatest(count(DISTINCT median_age), count(DISTINCT male_population),
                count(DISTINCT female_population), count(DISTINCT total_population),
                count(DISTINCT foreign_born)) > 1 AS rows_disagree,
       count(*) FILTER (male_population::HUGEINT + female_population <> total_population) > 0
           AS sexes_mismatch,
       count(*) FILTER (foreign_born > total_population) > 0 AS foreign_exceeds_total,
       sum(count) / nullif(min(total_population), 0) AS race_coverage
FROM clean_cities
GROUP BY city, state

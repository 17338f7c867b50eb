-- Each city's yearly profile, with the race concentration of the calendar year before.
-- uses: current_city_years
WITH profiles AS (
    SELECT year, city, state, sum(pow(count, 2)) / nullif(pow(sum(count), 2), 0) AS race_diversity,
           min(median_age) AS residents_median_age, min(total_population) AS total_population,
           min(foreign_born) AS foreign_born
    FROM current_city_years
    GROUP BY year, city, state
)
SELECT later.*, earlier.race_diversity AS previous_race_diversity
FROM profiles later
LEFT JOIN profiles earlier
       ON earlier.city = later.city AND earlier.state = later.state
      AND earlier.year = later.year::BIGINT - 1

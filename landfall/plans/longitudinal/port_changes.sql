-- Ports seen in all four study years: their group, first-year traits and changes.
-- uses: port_year_panel
SELECT port, round(race[1] - race[4], 12) > 0.05 AS treated,
       race[1] AS first_race, origins[1] AS first_origins, size[1] AS first_size,
       list_avg(origins[3:4]) - list_avg(origins[1:2]) AS origins_change,
       list_avg(size[3:4]) - list_avg(size[1:2]) AS size_change
FROM (
    SELECT port, list(race_diversity ORDER BY year) AS race,
           list(origins_diversity ORDER BY year) AS origins,
           list(ln(total_immigrants) ORDER BY year) AS size
    FROM port_year_panel
    WHERE year BETWEEN 2013 AND 2016 AND race_diversity IS NOT NULL
    GROUP BY port
    HAVING count(*) = 4
)

-- Pooled concentration of travellers and residents, by state and nationwide.
-- uses: port_city_table, port_origin_counts, clean_cities
WITH levels AS (
    SELECT DISTINCT 'state' AS level, state FROM clean_cities UNION ALL SELECT 'all', NULL
), visitors AS (
    SELECT *
    FROM port_origin_counts
    JOIN (SELECT port, min(state) AS home FROM port_city_table GROUP BY port) USING (port)
    JOIN levels ON level = 'all' OR state = home
), origins AS (
    SELECT state, sum(n_travellers) AS n FROM visitors GROUP BY state, origin
), races AS (
    SELECT state, sum(count) AS n FROM clean_cities GROUP BY GROUPING SETS ((state, race), (race))
)
SELECT
    level, state,
    (SELECT count(DISTINCT port) FROM visitors v
     WHERE v.state IS NOT DISTINCT FROM l.state) AS n_ports,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM origins o
     WHERE o.state IS NOT DISTINCT FROM l.state) AS total_immigrants,
    (SELECT sum(pow(n, 2)) / pow(sum(n), 2) FROM origins o
     WHERE o.state IS NOT DISTINCT FROM l.state) AS origins_diversity,
    (SELECT sum(pow(n, 2)) / nullif(pow(sum(n), 2), 0) FROM races r
     WHERE r.state IS NOT DISTINCT FROM l.state) AS race_diversity
FROM levels l

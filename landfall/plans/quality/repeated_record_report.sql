-- Record keys that repeat, as copies or conflicts.
-- uses: arrival_values
SELECT i94yr AS year, i94mon AS month, cicid, count(*) AS n_rows,
       count(DISTINCT record) AS n_versions, count(DISTINCT i94port) AS n_ports,
       if(n_versions = 1, 'copy', 'conflict') AS kind
FROM arrival_values record
WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL
GROUP BY i94yr, i94mon, cicid
HAVING count(*) > 1

-- The twenty most frequent pairs of port and age among business entries.
-- uses: entries
SELECT row_number() OVER (ORDER BY count(*) DESC, port NULLS FIRST, age NULLS FIRST)::INTEGER
           AS position,
       port, age, count(*) AS n_entries
FROM entries
WHERE visa = 1
GROUP BY port, age
QUALIFY position <= 20

-- Entries per visa class and calendar month, relative to the class's mean month.
-- uses: entries
SELECT visa, slot AS month, count(*) FILTER (entered = slot) AS n_entries,
       12 * n_entries / count(*) AS seasonal_index,
       sum(pow(n_entries / count(*), 2)) OVER (PARTITION BY visa) AS month_concentration
FROM (
    SELECT visa, month AS entered, unnest(range(1, 13))::INTEGER AS slot
    FROM entries
    WHERE visa IS NOT NULL AND month BETWEEN 1 AND 12
)
GROUP BY visa, slot

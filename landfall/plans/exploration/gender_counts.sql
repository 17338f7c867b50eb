-- Business entries of valid origin by gender.
-- uses: entries
SELECT gender, count(*) AS n_entries
FROM entries
WHERE visa = 1 AND origin IS NOT NULL AND origin NOT IN (SELECT code FROM invalid_origins)
GROUP BY gender

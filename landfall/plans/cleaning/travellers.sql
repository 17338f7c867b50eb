-- Business entries of known age and valid origin.
-- uses: entries
SELECT *
FROM entries
WHERE visa = 1 AND age IS NOT NULL AND origin IS NOT NULL
  AND origin NOT IN (SELECT code FROM invalid_origins)

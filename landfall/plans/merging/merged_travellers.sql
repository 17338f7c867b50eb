-- The travellers after the newest feed message of each record key has replaced the key's rows.
-- uses: travellers, deliveries
WITH decisions AS (
    SELECT * FROM deliveries
    WHERE year IS NOT NULL AND month IS NOT NULL AND cicid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, month, cicid ORDER BY msg_id DESC) = 1
)
SELECT cicid, year, month, port, origin, age, gender
FROM travellers ANTI JOIN decisions USING (year, month, cicid)
UNION ALL
SELECT cicid, year, month, port, origin, age, gender
FROM decisions
WHERE msg_type <> 'withdrawal' AND visa = 1 AND age IS NOT NULL AND origin IS NOT NULL
  AND origin NOT IN (SELECT code FROM invalid_origins)

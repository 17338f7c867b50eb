-- Each port's five largest origins.
-- uses: port_origin_counts
SELECT port, row_number() OVER largest::INTEGER AS position, origin, n_travellers, share,
       sum(share) OVER largest AS cumulative_share
FROM port_origin_counts
WINDOW largest AS (PARTITION BY port ORDER BY n_travellers DESC, origin)
QUALIFY position <= 5

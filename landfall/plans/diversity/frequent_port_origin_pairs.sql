-- Routes with at least 0.2% of all travellers at known ports.
-- uses: port_origin_counts
SELECT port, origin, n_travellers AS approx_travellers, sum(n_travellers) OVER ()::BIGINT AS n_total
FROM port_origin_counts
QUALIFY 500 * n_travellers >= n_total

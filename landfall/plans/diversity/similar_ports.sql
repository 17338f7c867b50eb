-- Each port's five most similar ports by the cosine of their origin counts.
-- uses: port_origin_counts
WITH units AS (
    SELECT port, origin, share / sqrt(sum(share * share) OVER (PARTITION BY port)) AS weight
    FROM port_origin_counts
), cosines AS (
    SELECT a.port, b.port AS other_port, sum(a.weight * b.weight) AS similarity,
           count(*) AS n_shared_origins
    FROM units a JOIN units b ON a.origin = b.origin AND a.port <> b.port
    GROUP BY ALL
)
SELECT port, row_number() OVER closest::INTEGER AS position, other_port, similarity, n_shared_origins
FROM cosines
WINDOW closest AS (PARTITION BY port ORDER BY round(similarity, 9) DESC, other_port)
QUALIFY position <= 5

-- uses: stored_edges, delivered_edges, grown_edges, stored_edges AS edges, ranks
WITH RECURSIVE shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM grown_edges),
history(updates, node, rank) AS (
    SELECT * FROM ranks WHERE updates = 4
    UNION ALL
    SELECT updates + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM history JOIN shares ON node = src
    WHERE updates < 9
    GROUP BY updates, dst
)
SELECT node, max(rank) FILTER (updates = 4) AS old_rank, max(rank) FILTER (updates = 9) AS new_rank
FROM history
GROUP BY node
HAVING new_rank IS NOT NULL

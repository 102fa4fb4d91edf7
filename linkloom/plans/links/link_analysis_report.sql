-- uses: delivered_edges AS edges, ranks, settled_ranks, hub_scores
SELECT section,
       (row_number() OVER (
           PARTITION BY section ORDER BY if(section = 'last_ids', node, '') DESC, round(score, 9) DESC, node
       ))::INTEGER AS position,
       node, score
FROM (
    SELECT 'rank' || updates AS section, 10 AS length, node, rank AS score FROM ranks WHERE updates IN (4, 9)
    UNION ALL SELECT 'last_ids', 10, node, rank FROM ranks WHERE updates = 4
    UNION ALL SELECT 'drift', 10, node, max(rank) - min(rank) FROM ranks WHERE updates IN (4, 9)
        GROUP BY node HAVING count(*) = 2
    UNION ALL SELECT 'converged', 5, node, rank FROM settled_ranks
    UNION ALL SELECT 'hub', 5, node, hub FROM hub_scores WHERE scaling = 'sqrt_ratio'
    UNION ALL SELECT 'authority', 5, node, authority FROM hub_scores WHERE scaling = 'sqrt_ratio'
)
WHERE score IS NOT NULL
QUALIFY position <= length

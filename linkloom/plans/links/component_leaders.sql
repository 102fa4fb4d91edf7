-- uses: stored_edges AS edges, components, ranks
SELECT component, n_nodes, n_edges, leader, leader_rank
FROM (SELECT component, n_nodes, count(*) AS n_edges FROM components JOIN edges ON node = src GROUP BY ALL)
LEFT JOIN (
    SELECT component, node AS leader, rank AS leader_rank
    FROM components JOIN ranks USING (node)
    WHERE updates = 4
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY round(rank, 9) DESC, node) = 1
) USING (component)

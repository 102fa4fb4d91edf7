-- uses: stored_edges AS edges, ranks
SELECT node, max(rank) FILTER (updates = 4) AS rank4, max(rank) FILTER (updates = 9) AS rank9,
       if(abs(rank4 - rank9) < 1e-8, 0, abs(rank4 - rank9)) AS drift
FROM ranks
GROUP BY node
HAVING rank4 IS NOT NULL

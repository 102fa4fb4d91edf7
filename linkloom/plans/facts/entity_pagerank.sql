-- uses: stored_facts, entity_edges AS edges, ranks
SELECT node AS entity, rank, count(*) AS in_degree FROM ranks JOIN edges ON node = dst WHERE updates = 4 GROUP BY ALL

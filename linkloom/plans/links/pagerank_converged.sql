-- uses: stored_edges AS edges, ranks, settled_ranks
SELECT * FROM settled_ranks

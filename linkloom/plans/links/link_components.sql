-- uses: stored_edges AS edges, components
SELECT * FROM components

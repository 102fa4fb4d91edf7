-- uses: stored_edges, delivered_edges, grown_edges AS edges, components
SELECT node, component FROM components

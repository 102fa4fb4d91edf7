-- uses: stored_edges AS edges, hub_scores
SELECT node, hub, authority FROM hub_scores WHERE scaling = 'sqrt_ratio'

-- uses: delivered_edges
SELECT src, dst FROM (SELECT src, dst, unnest(range(n_lines)) FROM delivered_edges)

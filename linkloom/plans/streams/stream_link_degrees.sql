-- uses: delivered_edges
SELECT node, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree
FROM (SELECT unnest([src, dst]) AS node, unnest([true, false]) AS leaves FROM delivered_edges)
GROUP BY node

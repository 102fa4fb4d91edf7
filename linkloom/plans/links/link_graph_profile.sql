-- uses: stored_edges AS edges
SELECT (SELECT count(*) FROM links) AS n_rows,
       (SELECT count(*) FROM edges) AS n_edges,
       count(*) AS n_nodes,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src AND x.src <> x.dst) AS n_mutual,
       count(*) FILTER (leaving IS NULL) AS n_no_out,
       count(*) FILTER (entering IS NULL) AS n_no_in,
       coalesce(max(leaving), 0) AS max_out_degree,
       coalesce(max(entering), 0) AS max_in_degree
FROM (SELECT src, count(*) AS leaving FROM edges GROUP BY src)
FULL JOIN (SELECT dst, count(*) AS entering FROM edges GROUP BY dst) ON src = dst

-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets
SELECT rel, src_age // 10 * 10 AS src_decade, dst_age // 10 * 10 AS dst_decade, count(*) AS n_edges,
       count(*) / sum(count(*)) OVER (PARTITION BY rel) AS share
FROM triplets
WHERE rel IS NOT NULL AND src_age BETWEEN 0 AND 120 AND dst_age BETWEEN 0 AND 120
GROUP BY 1, 2, 3

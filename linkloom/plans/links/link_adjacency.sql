-- uses: stored_edges AS edges
SELECT src AS node, 'out' AS direction, count(*) AS degree, list(dst ORDER BY dst) AS neighbors FROM edges GROUP BY src
UNION ALL
SELECT dst, 'in', count(*), list(src ORDER BY src) FROM edges GROUP BY dst

-- uses: friends
SELECT src AS person_id, (row_number() OVER (PARTITION BY src ORDER BY n_mutual DESC, dst))::INTEGER AS position,
       dst AS candidate_id, n_mutual
FROM (SELECT x.src, y.dst, count(*) AS n_mutual FROM friends x JOIN friends y ON x.dst = y.src GROUP BY ALL)
ANTI JOIN friends USING (src, dst)
WHERE src <> dst AND n_mutual >= 3
QUALIFY position <= 5

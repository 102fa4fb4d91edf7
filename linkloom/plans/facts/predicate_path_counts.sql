-- uses: stored_facts AS t
SELECT x.predicate AS first_predicate, y.predicate AS second_predicate, count(*) AS n_paths,
       count(DISTINCT x.object) AS n_middles
FROM t x JOIN t y ON x.object = y.subject
GROUP BY ALL

-- uses: stored_facts AS t
SELECT m.subject AS person, m.object AS spouse, x.object AS place, count(*) AS n_matches
FROM t m JOIN t x ON x.subject = m.subject JOIN t y ON y.subject = m.object AND y.object = x.object
WHERE m.predicate = '<marriedTo>' AND x.predicate = '<livesIn>' AND y.predicate = '<livesIn>'
GROUP BY ALL

-- uses: stored_facts AS t
SELECT x.subject AS a, y.object AS b
FROM t x JOIN t y ON x.subject = y.subject
WHERE x.predicate = '<livesIn>' AND x.object = '<Paris>' AND y.predicate = '<isLeaderOf>'

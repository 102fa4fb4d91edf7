-- uses: stored_facts AS t
SELECT x.subject AS leader, x.object AS place, y.object AS led
FROM t x JOIN t y ON x.subject = y.subject
WHERE x.predicate = '<livesIn>' AND y.predicate = '<isLeaderOf>'

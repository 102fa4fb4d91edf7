-- uses: delivered_facts AS t
SELECT 'capital' AS pattern, subject AS a, NULL::VARCHAR AS b
FROM t
WHERE predicate = '<hasCapital>' AND object = '<Nantes>'
UNION ALL
SELECT 'describe', predicate, object FROM t WHERE subject = '<Orlavia_Vexmoor>'
UNION ALL
SELECT 'leaders', x.subject, y.object
FROM t x JOIN t y ON x.subject = y.subject
WHERE x.predicate = '<livesIn>' AND x.object = '<Paris>' AND y.predicate = '<isLeaderOf>'
UNION ALL
SELECT 'players', x.object, x.subject
FROM t x JOIN t y ON x.object = y.subject
WHERE x.predicate = '<playsFor>' AND y.predicate = '<isLocatedIn>' AND y.object = '<United_Kingdom>'

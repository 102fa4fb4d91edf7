-- uses: stored_facts AS t
SELECT x.object AS a, x.subject AS b
FROM t x JOIN t y ON x.object = y.subject
WHERE x.predicate = '<playsFor>' AND y.predicate = '<isLocatedIn>' AND y.object = '<United_Kingdom>'

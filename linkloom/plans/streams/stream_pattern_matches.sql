-- uses: delivered_facts AS t
SELECT x.line_id AS plays_line_id, y.line_id AS located_line_id, x.object AS club, x.subject AS player
FROM t x JOIN t y ON x.object = y.subject
WHERE x.predicate = '<playsFor>' AND y.predicate = '<isLocatedIn>' AND y.object = '<United_Kingdom>'

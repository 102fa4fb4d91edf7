-- uses: stored_facts AS t
SELECT DISTINCT x.subject AS player, x.object AS club, born.object AS birthplace
FROM (
    SELECT subject, object FROM t WHERE predicate = '<playsFor>'
    EXCEPT
    SELECT subject, object FROM t WHERE predicate = '<memberOf>'
) x
LEFT JOIN t born ON born.subject = x.subject AND born.predicate = '<bornIn>'

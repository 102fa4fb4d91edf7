-- uses: stored_facts
WITH RECURSIVE triples AS (SELECT DISTINCT * FROM stored_facts),
chains AS (
    SELECT * FROM triples WHERE predicate IN ('<isLocatedIn>', '<parentOf>')
    UNION
    SELECT chains.subject, chains.predicate, triples.object
    FROM chains JOIN triples ON chains.object = triples.subject AND chains.predicate = triples.predicate
)
SELECT 'single_value' AS rule, * FROM triples WHERE predicate IN ('<bornIn>', '<bornOn>')
QUALIFY count(*) OVER (PARTITION BY subject, predicate) > 1
UNION ALL
SELECT 'symmetric', * FROM (SELECT * FROM triples EXCEPT SELECT object, predicate, subject FROM triples)
WHERE predicate = '<marriedTo>'
UNION ALL
SELECT 'object_located', * FROM triples
WHERE predicate IN ('<livesIn>', '<playsFor>')
  AND object NOT IN (SELECT subject FROM triples WHERE predicate = '<isLocatedIn>')
UNION ALL
SELECT 'acyclic', * FROM (SELECT * FROM triples INTERSECT SELECT object, predicate, subject FROM chains)

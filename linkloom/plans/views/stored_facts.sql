SELECT subject, predicate, object
FROM facts
WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL

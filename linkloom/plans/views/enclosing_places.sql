WITH RECURSIVE steps AS (SELECT DISTINCT subject, object FROM stored_facts WHERE predicate = '<isLocatedIn>'),
walks(entity, place, visited) AS (
    SELECT subject, object, [object] FROM steps
    UNION ALL
    SELECT entity, object, list_append(visited, object)
    FROM walks JOIN steps ON place = subject
    WHERE NOT list_contains(visited, object)
)
SELECT entity, place, min(len(visited))::INTEGER AS hops FROM walks GROUP BY ALL

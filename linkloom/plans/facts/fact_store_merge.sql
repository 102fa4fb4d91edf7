-- uses: stored_facts, delivered_facts
SELECT subject, predicate, object, if(count(DISTINCT source) = 2, 'both', min(source)) AS origin
FROM (
    SELECT *, 'stored' AS source FROM stored_facts
    UNION ALL BY NAME
    SELECT *, 'delivered' AS source FROM delivered_facts
)
GROUP BY ALL

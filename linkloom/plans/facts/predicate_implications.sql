-- uses: stored_facts
WITH t AS (SELECT *, count(*) OVER (PARTITION BY predicate) AS n FROM (SELECT DISTINCT * FROM stored_facts))
SELECT premise, conclusion, direction, count(*) AS support, count(*) / max(n) AS confidence
FROM (
    SELECT x.predicate AS premise, y.predicate AS conclusion, 'same' AS direction, x.n
    FROM t x JOIN t y ON x.subject = y.subject AND x.object = y.object AND x.predicate <> y.predicate
    UNION ALL
    SELECT x.predicate, y.predicate, 'inverse', x.n
    FROM t x JOIN t y ON x.subject = y.object AND x.object = y.subject
)
GROUP BY ALL

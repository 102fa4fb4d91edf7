WITH RECURSIVE moves AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
history(scaling, step, node, score) AS (
    SELECT unnest(['sqrt_ratio', 'l2']), 0, src, 1::DOUBLE FROM (SELECT DISTINCT src FROM edges)
    UNION ALL
    SELECT scaling, step + 1, dst, if(scaling = 'l2', x, sqrt(x)) / sqrt(sum(x * x) OVER (PARTITION BY scaling))
    FROM (
        SELECT scaling, step, dst, sum(score) AS x
        FROM history JOIN moves ON node = src AND parity = step % 2
        WHERE step < 20
        GROUP BY ALL
    )
)
SELECT scaling, node, max(score) FILTER (step = 20) AS hub, max(score) FILTER (step = 19) AS authority
FROM history
GROUP BY ALL

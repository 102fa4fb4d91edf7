WITH RECURSIVE shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
history(updates, node, rank) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM edges
    UNION ALL
    SELECT updates + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM history JOIN shares ON node = src
    WHERE updates < 100
    GROUP BY updates, dst
)
SELECT * FROM history

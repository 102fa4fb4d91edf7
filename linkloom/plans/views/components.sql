WITH RECURSIVE near AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
    UNION SELECT src, src FROM edges UNION SELECT dst, dst FROM edges
),
history(node, label) AS (
    SELECT src, src FROM near WHERE src = dst
    UNION ALL
    SELECT dst, min(label)
    FROM history JOIN near ON node = src
    GROUP BY dst
    QUALIFY bool_or(min(label) < min(label) FILTER (src = dst)) OVER ()
)
SELECT node, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS n_nodes FROM history GROUP BY node

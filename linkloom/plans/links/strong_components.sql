-- uses: stored_edges AS edges
WITH RECURSIVE reaches(origin, target) AS (
    SELECT node, node FROM (SELECT unnest([src, dst]) AS node FROM edges)
    UNION
    SELECT origin, dst FROM reaches JOIN edges ON target = src
),
members AS (
    SELECT x.origin AS node, min(x.target) AS component
    FROM reaches x JOIN reaches y ON x.origin = y.target AND x.target = y.origin
    GROUP BY ALL
),
leaking AS (
    SELECT s.component FROM edges JOIN members s ON src = s.node JOIN members d ON dst = d.node
    WHERE s.component <> d.component
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS n_nodes, component NOT IN (FROM leaking) AS closed
FROM members

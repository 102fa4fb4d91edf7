-- uses: stored_edges AS edges, components
WITH RECURSIVE reaches(origin, target) AS (
    SELECT node, node FROM components
    UNION
    SELECT origin, dst FROM reaches JOIN edges ON target = src
),
leader AS (
    SELECT x.origin AS node
    FROM reaches x JOIN reaches y ON x.origin = y.target AND x.target = y.origin
    GROUP BY x.origin ORDER BY count(*) DESC, x.origin LIMIT 1
),
upstream AS (SELECT origin AS node FROM reaches WHERE target IN (FROM leader)),
downstream AS (SELECT target AS node FROM reaches WHERE origin IN (FROM leader)),
placed AS (
    SELECT node, CASE
        WHEN node IN (FROM upstream) AND node IN (FROM downstream) THEN 'core'
        WHEN node IN (FROM upstream) THEN 'in'
        WHEN node IN (FROM downstream) THEN 'out'
        WHEN node IN (SELECT target FROM reaches WHERE origin IN (FROM upstream))
            AND node IN (SELECT origin FROM reaches WHERE target IN (FROM downstream)) THEN 'tube'
        WHEN component IN (SELECT component FROM components JOIN leader USING (node)) THEN 'tendril'
        ELSE 'disconnected'
    END AS region
    FROM components
)
SELECT node, region, count(*) OVER (PARTITION BY region) AS n_nodes FROM placed

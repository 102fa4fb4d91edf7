WITH totals AS (
    SELECT updates, coalesce(sum(rank), 0) AS total
    FROM range(101) AS steps(updates) LEFT JOIN ranks USING (updates)
    GROUP BY updates
),
moves AS (SELECT updates, abs(total - lag(total, 1, 0) OVER (ORDER BY updates)) AS moved FROM totals),
nodes AS (SELECT src FROM edges UNION SELECT dst FROM edges)
SELECT node, rank, updates
FROM ranks
WHERE updates = (SELECT coalesce(min(updates), 100) FROM moves WHERE moved <= 0.001 * (SELECT count(*) FROM nodes))

-- uses: friends
WITH RECURSIVE voters AS (FROM friends UNION SELECT src, src FROM friends),
history(step, person_id, community) AS (
    SELECT DISTINCT 0, src, src FROM friends
    UNION ALL
    SELECT step + 1, dst, community
    FROM history JOIN voters ON person_id = src
    WHERE step < 5
    GROUP BY step, dst, community
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1
)
SELECT person_id, community, count(*) OVER (PARTITION BY community) AS n_members FROM history WHERE step = 5

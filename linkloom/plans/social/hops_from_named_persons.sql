-- uses: seeds, friends
WITH RECURSIVE steps AS (
    SELECT src, dst, 1 AS length FROM friends
    UNION SELECT src, src, 0 FROM friends
    UNION SELECT person_id, person_id, 0 FROM seeds
),
history(person_id, best) AS (
    SELECT person_id, {hops: 0, seed: person_id} FROM seeds
    UNION ALL
    SELECT dst, min({hops: best.hops + length, seed: best.seed})
    FROM history JOIN steps ON person_id = src
    GROUP BY dst
    QUALIFY max(min(length)) OVER () = 1
)
SELECT DISTINCT person_id, best.hops AS hops, best.seed AS nearest_seed FROM history

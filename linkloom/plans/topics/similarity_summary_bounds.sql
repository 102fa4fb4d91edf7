-- uses: stored_weights AS weights, topics, matrix
-- Two rows: the exact figures, with the lowest and with the highest scores that the quartiles may be.
WITH ranked AS (SELECT score, row_number() OVER (ORDER BY score) AS place, count(*) OVER () AS n FROM matrix),
allowed AS (
    SELECT score, [if(abs(place - share * n) <= 0.001 * n + 1, score, NULL) FOR share IN [0.25, 0.5, 0.75]] AS near
    FROM ranked
)
SELECT count(*) AS n, avg(score) AS mean, stddev_samp(score) AS stddev, min(score) AS min_score,
       unnest([min(near[1]), max(near[1])]) AS p25,
       unnest([min(near[2]), max(near[2])]) AS p50,
       unnest([min(near[3]), max(near[3])]) AS p75,
       max(score) AS max_score
FROM allowed

-- uses: stored_weights AS weights, topics, matrix, close_pairs
SELECT topic_a AS topic_id, period_a AS period,
       count(*) FILTER (years_on = -1) AS n_before, count(*) FILTER (years_on = 1) AS n_after,
       ['born', 'continued', 'merged'][least(n_before, 2) + 1] AS origin,
       ['ends', 'continues', 'splits'][least(n_after, 2) + 1] AS fate
FROM close_pairs
WHERE years_on IS NOT NULL
GROUP BY topic_a, period_a

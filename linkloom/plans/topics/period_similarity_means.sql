-- uses: stored_weights AS weights, topics, matrix
WITH periods AS (SELECT period, count(*) AS n FROM topics GROUP BY period)
SELECT period_a, period_b, n_pairs, count(cosine_shared) AS n_scored, avg(cosine_shared) AS mean_cosine
FROM (SELECT a.period AS period_a, b.period AS period_b, a.n * b.n AS n_pairs FROM periods a, periods b)
LEFT JOIN matrix USING (period_a, period_b)
GROUP BY ALL

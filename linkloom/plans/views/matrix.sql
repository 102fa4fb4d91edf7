WITH terms AS (SELECT * FROM weights JOIN topics USING (topic_id, period))
SELECT a.topic_id AS topic_a, a.period AS period_a, b.topic_id AS topic_b, b.period AS period_b,
       a.topic_no AS src, b.topic_no AS dst, b.year - a.year AS years_on,
       count(*) AS n_shared,
       sum(sqrt(a.share * b.share)) AS score,
       sum(a.weight * b.weight) / sqrt(sum(a.weight * a.weight) * sum(b.weight * b.weight)) AS cosine_shared,
       sum(a.weight * b.weight / a.length / b.length) AS cosine_full,
       sum(a.weight * ln(a.weight / b.weight)) AS divergence
FROM terms a JOIN terms b USING (term_id)
GROUP BY ALL

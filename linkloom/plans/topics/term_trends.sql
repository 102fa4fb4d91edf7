-- uses: stored_weights AS weights, topics
WITH trends AS (
    SELECT term_id, period, year, count(*) AS n_topics, sum(share) / max(n_in_year) AS prevalence
    FROM weights JOIN (SELECT *, count(*) OVER (PARTITION BY year) AS n_in_year FROM topics) USING (topic_id, period)
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT x.term_id, x.period, x.n_topics, x.prevalence,
       CASE WHEN x.year - 1 IN (SELECT year FROM trends) THEN coalesce(y.prevalence, 0) END AS previous_prevalence
FROM trends x LEFT JOIN trends y ON x.term_id = y.term_id AND x.year = y.year + 1

SELECT topic_id, period, row_number() OVER (ORDER BY topic_id, period) - 1 AS topic_no,
       CASE WHEN regexp_full_match(period, '[0-9]{4}') THEN period::INTEGER END AS year,
       count(*) AS n_terms, sum(weight) AS total_weight, sqrt(sum(weight * weight)) AS length
FROM weights
GROUP BY topic_id, period

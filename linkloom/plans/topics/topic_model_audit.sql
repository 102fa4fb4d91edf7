WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY period, topic_id, term_id) AS copies
    FROM topic_weights
    WHERE period IS NOT NULL AND topic_id IS NOT NULL AND term_id IS NOT NULL AND isfinite(weight)
)
SELECT period, n_rows, n_rows - count(weight) AS n_unusable, count(DISTINCT topic_id) AS n_topics,
       count(*) FILTER (weight <= 0) AS n_not_positive,
       count(DISTINCT (topic_id, term_id)) FILTER (copies > 1) AS n_repeated,
       count(DISTINCT term_id) FILTER (term_id NOT IN (SELECT id FROM vocabulary WHERE id IS NOT NULL))
           AS n_unknown_terms,
       regexp_full_match(period, '[0-9]{4}') AND period <> '9999'
           AND printf('%04d', try_cast(period AS INTEGER) + 1) IN (SELECT period FROM usable) AS has_next_year
FROM (SELECT period, count(*) AS n_rows FROM topic_weights WHERE period IS NOT NULL GROUP BY period)
LEFT JOIN usable USING (period)
GROUP BY period, n_rows

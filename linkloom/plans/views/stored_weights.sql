SELECT period, topic_id, term_id, sum(weight) AS weight,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY period, topic_id) AS share
FROM topic_weights AS raw
WHERE period IS NOT NULL AND topic_id IS NOT NULL AND term_id IS NOT NULL AND isfinite(raw.weight)
GROUP BY period, topic_id, term_id
HAVING sum(raw.weight) > 0

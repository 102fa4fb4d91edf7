SELECT period, topic_id, term_id, sum(w) AS weight, sum(w) / sum(sum(w)) OVER (PARTITION BY period, topic_id) AS share
FROM (
    SELECT doc ->> 'period' AS period, try_cast(doc ->> 'topicId' AS BIGINT) AS topic_id,
           doc ->> 'termId' AS term_id, try_cast(doc ->> 'weight' AS DOUBLE) AS w
    FROM json_objects
    WHERE feed = 'weights' AND json_type(doc, 'period') = 'VARCHAR' AND json_type(doc, 'termId') = 'VARCHAR'
      AND json_type(doc, 'topicId') IN ('BIGINT', 'UBIGINT')
      AND json_type(doc, 'weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
WHERE topic_id IS NOT NULL AND isfinite(w)
GROUP BY period, topic_id, term_id
HAVING sum(w) > 0

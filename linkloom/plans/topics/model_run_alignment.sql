-- uses: stored_weights, json_objects, delivered_weights
SELECT period, x.topic_id, y.topic_id AS stored_topic_id, sum(sqrt(x.share * y.share)) AS score
FROM delivered_weights x LEFT JOIN stored_weights y USING (period, term_id)
GROUP BY period, x.topic_id, y.topic_id
QUALIFY row_number() OVER (PARTITION BY period, x.topic_id ORDER BY round(score, 9) DESC NULLS LAST, y.topic_id) = 1

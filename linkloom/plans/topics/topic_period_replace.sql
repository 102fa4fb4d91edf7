-- uses: stored_weights, json_objects, delivered_weights
SELECT period, topic_id, term_id, weight, 'delivered' AS origin FROM delivered_weights
UNION ALL
SELECT period, topic_id, term_id, weight, 'stored' FROM stored_weights ANTI JOIN delivered_weights USING (period)

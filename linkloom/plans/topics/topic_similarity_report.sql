-- uses: json_objects, delivered_weights AS weights, topics, matrix, close_pairs
SELECT topic_a, period_a, topic_b, period_b, score AS bhattacharyya, cosine_shared AS cosine,
       topic_a = topic_b OR period_a = period_b AS same_id_or_period
FROM close_pairs

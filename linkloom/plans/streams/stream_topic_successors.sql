-- uses: json_objects, delivered_weights AS weights, topics, matrix, successors
SELECT topic_a, period_a, topic_b, period_b, score FROM successors

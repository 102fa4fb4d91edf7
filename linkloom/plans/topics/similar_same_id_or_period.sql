-- uses: stored_weights AS weights, topics, matrix, close_pairs
SELECT topic_a, period_a, topic_b, period_b, score FROM close_pairs WHERE topic_a = topic_b OR period_a = period_b

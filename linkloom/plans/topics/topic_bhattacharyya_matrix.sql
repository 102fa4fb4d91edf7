-- uses: stored_weights AS weights, topics, matrix
SELECT topic_a, period_a, topic_b, period_b, score FROM matrix

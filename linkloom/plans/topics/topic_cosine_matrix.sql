-- uses: stored_weights AS weights, topics, matrix
SELECT topic_a, period_a, topic_b, period_b, n_shared, cosine_shared, cosine_full FROM matrix

-- uses: stored_weights AS weights, topics, matrix
SELECT topic_a, period_a, topic_b, period_b, if(abs(divergence) < 1e-6, 0, divergence) AS divergence FROM matrix

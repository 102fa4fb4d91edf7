-- uses: stored_weights AS weights, topics, matrix
SELECT topic_a, period_a, topic_b, period_b, cosine_full AS cosine
FROM matrix
WHERE src < dst AND round(cosine_full, 9) >= 0.9

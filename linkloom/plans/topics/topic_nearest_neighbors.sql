-- uses: stored_weights AS weights, topics, matrix
SELECT topic_a, period_a,
       (row_number() OVER (PARTITION BY src ORDER BY round(score, 9) DESC, dst))::INTEGER AS position,
       topic_b, period_b, score
FROM matrix
WHERE src <> dst
QUALIFY position <= 5

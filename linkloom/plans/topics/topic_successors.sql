-- uses: stored_weights AS weights, topics, matrix
SELECT *, count(DISTINCT topic_b) OVER (PARTITION BY topic_a, period_a) = 1 AS agree
FROM (
    SELECT *
    FROM (
        SELECT unnest(['bhattacharyya', 'cosine']) AS metric, topic_a, period_a, topic_b, period_b,
               unnest([score, cosine_shared]) AS score
        FROM matrix
        WHERE years_on = 1
    )
    QUALIFY row_number() OVER (PARTITION BY metric, topic_a, period_a ORDER BY round(score, 9) DESC, topic_b) = 1
)

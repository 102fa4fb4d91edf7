-- uses: stored_weights AS weights, topics, matrix, successors
SELECT topic_a, period_a, topic_b, period_b, term_id,
       max(share) FILTER (period = period_a) AS share_a, max(share) FILTER (period = period_b) AS share_b,
       CASE WHEN share_b IS NULL THEN 'dropped' WHEN share_a IS NULL THEN 'gained' ELSE 'kept' END AS status
FROM (SELECT *, unnest([topic_a, topic_b]) AS topic_id, unnest([period_a, period_b]) AS period FROM successors)
JOIN weights USING (topic_id, period)
GROUP BY topic_a, period_a, topic_b, period_b, term_id

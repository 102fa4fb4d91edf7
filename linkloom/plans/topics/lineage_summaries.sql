-- uses: stored_weights AS weights, topics, matrix, successors AS edges, components
SELECT arg_max(topic_b, period_b) AS last_topic_id, max(period_b) AS last_period, min(period_a) AS first_period,
       max(n_nodes) AS n_topics, count(*) FILTER (src NOT IN (SELECT dst FROM edges)) AS n_origins,
       avg(score) AS mean_score, min(score) AS min_score
FROM edges JOIN components ON src = node
GROUP BY component

-- uses: stored_weights AS weights, topics, matrix, close_pairs AS edges, components
SELECT x.topic_id, x.period, y.topic_id AS group_topic_id, y.period AS group_period, n_nodes AS n_topics
FROM components JOIN topics x ON node = x.topic_no JOIN topics y ON component = y.topic_no

-- uses: json_objects, delivered_weights AS weights, topics, matrix, successors AS edges, components
SELECT topic_a, period_a, topic_b, period_b, score, src, dst, component AS lineage
FROM edges JOIN components ON src = node

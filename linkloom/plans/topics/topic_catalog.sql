-- uses: stored_weights AS weights, topics
SELECT topic_id, period, topic_no, n_terms, total_weight,
       list(coalesce(term, term_id) ORDER BY round(weight, 9) DESC, term_id)[1:10] AS top_terms
FROM topics JOIN weights USING (topic_id, period)
LEFT JOIN (SELECT id, min(term) AS term FROM vocabulary GROUP BY id) ON term_id = id
GROUP BY ALL

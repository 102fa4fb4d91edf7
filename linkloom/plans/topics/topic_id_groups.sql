-- uses: stored_weights
SELECT topic_id, list_sort(list(DISTINCT period)) AS periods, count(DISTINCT term_id) AS n_terms,
       coalesce(list_sort(list(DISTINCT term_id) FILTER (n_periods > 1)), []) AS recurring_terms
FROM (SELECT *, count(*) OVER (PARTITION BY topic_id, term_id) AS n_periods FROM stored_weights)
GROUP BY topic_id

-- uses: stored_weights
SELECT paper_id, period, topic_id, sum(share) AS score
FROM (
    SELECT DISTINCT paper_id, period, id AS term_id
    FROM (SELECT paper_id, period, unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}-]+')) AS word FROM papers)
    JOIN vocabulary ON word = lower(term)
    WHERE paper_id IS NOT NULL
)
JOIN stored_weights USING (period, term_id)
GROUP BY paper_id, period, topic_id
QUALIFY row_number() OVER (PARTITION BY paper_id, period ORDER BY round(score, 9) DESC, topic_id) = 1

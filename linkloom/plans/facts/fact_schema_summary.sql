-- uses: stored_facts
WITH triples AS (SELECT DISTINCT * FROM stored_facts),
subjects AS (SELECT subject, list(DISTINCT predicate ORDER BY predicate) AS predicates FROM triples GROUP BY subject),
shapes AS (
    SELECT predicates, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, min(subject)) AS shape
    FROM subjects GROUP BY predicates
),
shaped AS (SELECT * FROM subjects JOIN shapes USING (predicates))
SELECT s.shape AS subject_shape, predicate, coalesce(o.shape, 0) AS object_shape,
       count(*) AS n_facts, count(DISTINCT t.subject) AS n_subjects,
       s.predicates AS shape_predicates, s.size AS shape_size
FROM triples t JOIN shaped s ON t.subject = s.subject LEFT JOIN shaped o ON t.object = o.subject
GROUP BY ALL

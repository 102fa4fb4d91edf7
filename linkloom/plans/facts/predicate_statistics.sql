-- uses: stored_facts
SELECT predicate, sum(copies)::BIGINT AS n_rows, count(*) AS n_facts, count(DISTINCT subject) AS n_subjects,
       count(DISTINCT object) AS n_objects, count(DISTINCT subject) FILTER (fan_out > 1) AS n_multi_valued,
       first(object ORDER BY fan_in DESC, object) AS top_object, max(fan_in) AS top_object_subjects
FROM (
    SELECT *, count(*) AS copies, count(*) OVER (PARTITION BY predicate, subject) AS fan_out,
           count(*) OVER (PARTITION BY predicate, object) AS fan_in
    FROM stored_facts
    GROUP BY subject, predicate, object
)
GROUP BY predicate

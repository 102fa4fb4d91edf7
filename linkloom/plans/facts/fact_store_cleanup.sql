WITH kept AS (
    SELECT * FROM facts WHERE trim(subject, ' <>') <> '' AND trim(predicate, ' <>') <> '' AND trim(object, ' <>') <> ''
),
spellings AS (
    SELECT term, first_value(term) OVER (PARTITION BY trim(lower(term), ' <>') ORDER BY count(*) DESC, term) AS best
    FROM (SELECT unnest([subject, predicate, object]) AS term FROM kept)
    GROUP BY term
)
SELECT s.best AS subject, p.best AS predicate, o.best AS object, count(*) AS n_rows,
       count(*) FILTER (s.best <> s.term OR p.best <> p.term OR o.best <> o.term) AS n_respelled
FROM kept
JOIN spellings AS s ON s.term = kept.subject
JOIN spellings AS p ON p.term = kept.predicate
JOIN spellings AS o ON o.term = kept.object
GROUP BY s.best, p.best, o.best

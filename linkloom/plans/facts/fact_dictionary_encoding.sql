-- uses: stored_facts
SELECT term, row_number() OVER (ORDER BY term) - 1 AS code, count(*) AS n_uses
FROM (SELECT unnest([subject, predicate, object]) AS term FROM stored_facts)
GROUP BY term

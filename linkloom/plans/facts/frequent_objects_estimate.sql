-- uses: stored_facts
SELECT object, count(*) AS n_rows
FROM stored_facts
GROUP BY object
HAVING n_rows >= 0.0015::DOUBLE * (SELECT count(*) FROM stored_facts)

-- uses: stored_contacts AS edges
WITH known AS (
    SELECT person_id, count(*) AS versions
    FROM (SELECT DISTINCT * FROM persons)
    WHERE person_id IS NOT NULL
    GROUP BY ALL
)
SELECT 'null_id' AS finding, count(*) AS n FROM persons WHERE person_id IS NULL
UNION ALL SELECT 'repeated_person', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) FROM persons
UNION ALL SELECT 'conflicting_id', count(*) FROM known WHERE versions > 1
UNION ALL
SELECT 'isolated_person', count(*)
FROM known ANTI JOIN edges x ON person_id = x.src ANTI JOIN edges y ON person_id = y.dst
UNION ALL SELECT 'repeated_contact', count(*) - (SELECT count(*) FROM edges) FROM contacts
UNION ALL SELECT 'null_end', count(*) FROM edges WHERE src IS NULL OR dst IS NULL
UNION ALL
SELECT 'unknown_end', count(*)
FROM edges LEFT JOIN known s ON src = s.person_id LEFT JOIN known d ON dst = d.person_id
WHERE src IS DISTINCT FROM s.person_id OR dst IS DISTINCT FROM d.person_id
UNION ALL SELECT 'self_loop', count(*) FROM edges WHERE src = dst

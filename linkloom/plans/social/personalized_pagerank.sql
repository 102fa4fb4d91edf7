-- uses: seeds, stored_contacts
WITH RECURSIVE shares AS (
    SELECT src, dst, interactions / sum(interactions) OVER (PARTITION BY src) AS share
    FROM stored_contacts
    WHERE src IS NOT NULL AND dst IS NOT NULL AND interactions > 0
    UNION ALL
    SELECT person_id, person_id, 0 FROM seeds
),
history(updates, person_id, score) AS (
    SELECT 0, person_id, 1::DOUBLE FROM seeds
    UNION ALL
    SELECT updates + 1, dst, 0.85 * sum(score * share) + if(dst IN (FROM seeds), 0.15, 0)
    FROM history JOIN shares ON person_id = src
    WHERE updates < 9
    GROUP BY updates, dst
)
SELECT person_id, score FROM history WHERE updates = 9

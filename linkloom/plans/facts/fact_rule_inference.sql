-- uses: stored_facts
WITH RECURSIVE direct AS (
    SELECT *, 0 AS depth FROM stored_facts
    UNION SELECT object, predicate, subject, 1 FROM stored_facts WHERE predicate = '<marriedTo>'
    UNION SELECT subject, '<memberOf>', object, 1 FROM stored_facts WHERE predicate = '<playsFor>'
    UNION SELECT object, '<isLocatedIn>', subject, 1 FROM stored_facts WHERE predicate = '<hasCapital>'
),
homes(person, place, depth) USING KEY (person, place) AS (
    SELECT subject, object, depth FROM direct WHERE predicate = '<livesIn>'
    UNION ALL
    SELECT homes.person, object, min(greatest(homes.depth, direct.depth)) + 1 AS reached
    FROM homes JOIN direct ON homes.place = subject AND predicate = '<isLocatedIn>'
    LEFT JOIN recurring.homes AS known ON known.person = homes.person AND known.place = object
    GROUP BY homes.person, object
    HAVING min(known.depth) IS NULL OR reached < min(known.depth)
)
SELECT subject, predicate, object, min(depth)::INTEGER AS depth
FROM (SELECT * FROM direct UNION ALL SELECT person, '<livesIn>', place, depth FROM homes) AS found
GROUP BY subject, predicate, object
HAVING min(found.depth) > 0

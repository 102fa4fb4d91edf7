-- uses: stored_persons AS person_rows, vertices
WITH latest AS (
    SELECT try_cast(f[1] AS BIGINT) AS person_id, f[2] AS first_name, f[3] AS last_name,
           try_cast(f[4] AS INTEGER) AS age
    FROM (SELECT *, string_split(line, ',') AS f FROM social_lines WHERE feed = 'persons')
    WHERE regexp_matches(line, '^[+-]?[0-9]+,[^,]*,[^,]*,[+-]?[0-9]+(,|$)')
      AND person_id IS NOT NULL AND age IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, line_id DESC) = 1
),
changed AS (FROM latest EXCEPT FROM vertices)
SELECT *, if(person_id IN (SELECT person_id FROM vertices), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM vertices ANTI JOIN changed USING (person_id)

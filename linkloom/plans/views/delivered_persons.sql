SELECT DISTINCT try_cast(f[1] AS BIGINT) AS person_id, f[2] AS first_name, f[3] AS last_name,
       try_cast(f[4] AS INTEGER) AS age
FROM (SELECT line, string_split(line, ',') AS f FROM social_lines WHERE feed = 'persons')
WHERE regexp_matches(line, '^[+-]?[0-9]+,[^,]*,[^,]*,[+-]?[0-9]+(,|$)') AND person_id IS NOT NULL AND age IS NOT NULL

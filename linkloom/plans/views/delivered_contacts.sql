SELECT DISTINCT try_cast(f[1] AS BIGINT) AS src, try_cast(f[2] AS BIGINT) AS dst, f[3] AS rel,
       try_cast(f[4] AS INTEGER) AS interactions
FROM (SELECT line, string_split(line, ',') AS f FROM social_lines WHERE feed = 'contacts')
WHERE regexp_matches(line, '^[+-]?[0-9]+,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(,|$)')
  AND src IS NOT NULL AND dst IS NOT NULL AND interactions IS NOT NULL

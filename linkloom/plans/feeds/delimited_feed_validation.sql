WITH lines AS (
    SELECT 'hits' AS feed, line_id, line, ' ' AS separator, 3 AS needed, [] AS longs, [3] AS ints FROM hit_lines
    UNION ALL SELECT 'facts', line_id, line, chr(9), 3, [], [] FROM fact_lines
    UNION ALL SELECT 'links', line_id, line, ',', 2, [], [] FROM link_lines
    UNION ALL SELECT feed, line_id, line, ',', 4, [1], [4] FROM social_lines WHERE feed = 'persons'
    UNION ALL SELECT feed, line_id, line, ',', 4, [1, 2], [4] FROM social_lines WHERE feed = 'contacts'
)
SELECT feed, line_id, line,
       CASE WHEN len(f) < needed THEN 'short'
            WHEN list_bool_or([NOT regexp_full_match(f[i], '[+-]?[0-9]+') FOR i IN longs || ints])
              OR list_bool_or([try_cast(f[i] AS BIGINT) IS NULL FOR i IN longs])
              OR list_bool_or([try_cast(f[i] AS INTEGER) IS NULL FOR i IN ints]) THEN 'bad_number' END AS reason
FROM (SELECT *, string_split(rtrim(line, separator), separator) AS f FROM lines)
WHERE reason IS NOT NULL

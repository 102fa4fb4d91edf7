SELECT line_id, received_at, logged_hour, f[1] AS site, split_part(f[1], '.', 1) AS prefix, f[2] AS page,
       try_cast(f[3] AS INTEGER) AS hits, nullif(f[4], '') AS extra
FROM (SELECT *, string_split(line, ' ') AS f FROM hit_lines)
WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL

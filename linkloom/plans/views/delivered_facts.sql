SELECT line_id, f[1] AS subject, f[2] AS predicate, f[3] AS object
FROM (SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM fact_lines)
WHERE len(f) >= 3

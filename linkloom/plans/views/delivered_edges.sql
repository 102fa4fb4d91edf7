SELECT f[1] AS src, f[2] AS dst, count(*) AS n_lines
FROM (SELECT string_split(rtrim(line, ','), ',') AS f FROM link_lines)
WHERE len(f) >= 2
GROUP BY ALL

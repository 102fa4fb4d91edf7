-- uses: json_objects
SELECT feed, field,
       CASE json_type(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'corrupt' END AS kind,
       count(*) AS n_lines
FROM (SELECT feed, doc, unnest(coalesce(list_distinct(json_keys(doc)), [''])) AS field FROM json_objects)
GROUP BY ALL

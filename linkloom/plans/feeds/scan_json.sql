-- uses: json_objects
SELECT try_cast(doc ->> 'id' AS BIGINT) AS paper_id,
       CASE WHEN json_type(doc, 'period') = 'VARCHAR' THEN doc ->> 'period' END AS period,
       CASE WHEN json_type(doc, 'title') = 'VARCHAR' THEN doc ->> 'title' END AS title,
       CASE WHEN json_type(doc, 'categories') = 'ARRAY' THEN doc ->> '$.categories[*]' END AS categories
FROM json_objects
WHERE feed = 'papers' AND json_type(doc, 'id') IN ('BIGINT', 'UBIGINT') AND paper_id IS NOT NULL

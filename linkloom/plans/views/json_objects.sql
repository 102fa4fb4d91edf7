SELECT feed, CASE WHEN json_valid(line) AND ltrim(line, ' ' || chr(9)) LIKE '{%' THEN line END AS doc FROM model_lines

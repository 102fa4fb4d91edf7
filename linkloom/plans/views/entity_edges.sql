SELECT DISTINCT subject AS src, object AS dst FROM stored_facts WHERE subject LIKE '<%>' AND object LIKE '<%>'

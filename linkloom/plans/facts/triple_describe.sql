-- uses: stored_facts
SELECT predicate AS a, object AS b FROM stored_facts WHERE subject = '<Orlavia_Vexmoor>'

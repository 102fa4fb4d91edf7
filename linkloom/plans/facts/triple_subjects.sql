-- uses: stored_facts
SELECT subject AS a FROM stored_facts WHERE predicate = '<hasCapital>' AND object = '<Nantes>'

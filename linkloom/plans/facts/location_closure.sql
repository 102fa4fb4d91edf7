-- uses: stored_facts, enclosing_places
SELECT * FROM enclosing_places WHERE entity <> place

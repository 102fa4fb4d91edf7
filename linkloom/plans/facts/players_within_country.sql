-- uses: stored_facts, enclosing_places
SELECT DISTINCT object AS club, subject AS player, hops
FROM stored_facts JOIN enclosing_places ON object = entity
WHERE predicate = '<playsFor>' AND place = '<United_Kingdom>'

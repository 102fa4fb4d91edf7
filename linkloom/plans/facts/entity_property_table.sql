-- uses: stored_facts
SELECT subject, count(*) AS n_facts, count(DISTINCT predicate) AS n_predicates,
       coalesce(list(object ORDER BY object) FILTER (predicate = '<livesIn>'), []) AS lives_in,
       coalesce(list(object ORDER BY object) FILTER (predicate = '<isLeaderOf>'), []) AS leader_of,
       coalesce(list(object ORDER BY object) FILTER (predicate = '<playsFor>'), []) AS plays_for,
       coalesce(list(object ORDER BY object) FILTER (predicate = '<isLocatedIn>'), []) AS located_in,
       coalesce(list(object ORDER BY object) FILTER (predicate = '<hasCapital>'), []) AS capitals
FROM (SELECT DISTINCT * FROM stored_facts)
GROUP BY subject

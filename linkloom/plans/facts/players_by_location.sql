-- uses: stored_facts AS t
SELECT y.object AS location, count(*) AS n_matches, count(DISTINCT x.object) AS n_clubs,
       count(DISTINCT x.subject) AS n_players
FROM t x JOIN t y ON x.object = y.subject
WHERE x.predicate = '<playsFor>' AND y.predicate = '<isLocatedIn>'
GROUP BY ALL

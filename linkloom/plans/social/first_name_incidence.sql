-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets
SELECT first_name, min(person_id) AS person_id, count(*) AS n_persons,
       (SELECT count(*) FROM triplets WHERE src_first_name = first_name)
       + (SELECT count(*) FROM triplets
          WHERE dst_first_name = first_name AND src_first_name IS DISTINCT FROM dst_first_name)
           AS n_edges
FROM vertices
WHERE first_name IS NOT NULL
GROUP BY first_name

-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets
SELECT * FROM triplets

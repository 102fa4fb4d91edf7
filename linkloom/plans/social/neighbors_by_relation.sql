-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets, named_friends
SELECT * FROM named_friends

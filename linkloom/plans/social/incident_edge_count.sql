-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets
SELECT count(*) AS n FROM triplets WHERE 'Kendall' IN (src_first_name, dst_first_name)

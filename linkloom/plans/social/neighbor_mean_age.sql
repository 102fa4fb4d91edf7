-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets, heard_ages
SELECT vertices.*, (sum(heard) // count(heard))::BIGINT AS mean_age
FROM vertices JOIN heard_ages USING (person_id)
GROUP BY ALL

-- uses: delivered_persons AS person_rows, vertices, delivered_contacts AS edges, triplets, heard_ages, named_friends
(SELECT 'lookup' AS section, * FROM vertices WHERE first_name = 'Kendall' ORDER BY person_id LIMIT 1)
UNION ALL BY NAME
SELECT 'incident' AS section, count(*) AS value FROM triplets WHERE 'Kendall' IN (src_first_name, dst_first_name)
UNION ALL BY NAME
SELECT 'friend' AS section, * FROM named_friends
UNION ALL BY NAME
SELECT 'mean_age' AS section, vertices.*, (sum(heard) // count(*))::BIGINT AS value
FROM vertices JOIN heard_ages USING (person_id)
GROUP BY ALL

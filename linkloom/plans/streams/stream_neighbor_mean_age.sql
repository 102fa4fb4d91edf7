-- uses: stored_persons AS person_rows, vertices, delivered_contacts AS edges, triplets, heard_ages
SELECT person_id, count(*) AS n_ages, (sum(heard) // count(*))::BIGINT AS mean_age
FROM heard_ages
WHERE heard IS NOT NULL
GROUP BY person_id

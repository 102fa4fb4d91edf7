-- uses: stored_persons AS person_rows, vertices, stored_contacts AS edges, triplets, heard_ages
SELECT person_id, rel, count(*) AS n_messages, count(heard) AS n_ages, sum(heard)::BIGINT AS age_sum,
       min(heard) AS min_age, max(heard) AS max_age, (sum(heard) // count(heard))::BIGINT AS mean_age
FROM heard_ages
WHERE rel IS NOT NULL
GROUP BY ALL

-- uses: stored_persons AS person_rows, vertices
SELECT * FROM vertices WHERE first_name = 'Kendall' ORDER BY person_id LIMIT 1

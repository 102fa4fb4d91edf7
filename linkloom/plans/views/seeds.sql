SELECT DISTINCT person_id FROM persons WHERE first_name = 'Kendall' AND person_id IS NOT NULL

SELECT *
FROM person_rows
WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY first_name NULLS LAST, last_name NULLS LAST, age NULLS LAST
) = 1

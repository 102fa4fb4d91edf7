SELECT first_name AS name, age FROM persons WHERE age > 18

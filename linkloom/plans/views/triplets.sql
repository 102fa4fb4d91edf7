SELECT edges.*,
       s.first_name AS src_first_name, s.last_name AS src_last_name, s.age AS src_age,
       d.first_name AS dst_first_name, d.last_name AS dst_last_name, d.age AS dst_age
FROM edges JOIN vertices s ON src = s.person_id JOIN vertices d ON dst = d.person_id

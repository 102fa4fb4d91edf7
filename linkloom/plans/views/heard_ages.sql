SELECT src AS person_id, rel, dst_age AS heard FROM triplets
UNION ALL
SELECT dst, rel, src_age FROM triplets

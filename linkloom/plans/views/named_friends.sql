SELECT vertices.*
FROM triplets JOIN vertices ON person_id = if(src_first_name = 'Kendall', dst, src)
WHERE rel = 'friend' AND 'Kendall' IN (src_first_name, dst_first_name)

SELECT *
FROM matrix
WHERE years_on = 1
QUALIFY row_number() OVER (PARTITION BY src ORDER BY round(score, 9) DESC, topic_b) = 1

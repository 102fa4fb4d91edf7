-- uses: hit_records
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY total DESC, page))::INTEGER AS position, page, total,
       (sum(total) OVER (PARTITION BY prefix))::BIGINT AS prefix_total
FROM (SELECT prefix, page, sum(hits)::BIGINT AS total FROM hit_records GROUP BY ALL)
QUALIFY position <= 10

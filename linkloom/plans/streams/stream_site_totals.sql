-- uses: hit_records
SELECT site, prefix, count(*) AS n_lines, sum(hits)::BIGINT AS total FROM hit_records GROUP BY ALL

-- uses: hit_records
SELECT 'site' AS level, site AS name, sum(hits)::BIGINT AS total FROM hit_records GROUP BY site
UNION ALL
SELECT 'prefix', prefix, sum(hits)::BIGINT FROM hit_records GROUP BY prefix

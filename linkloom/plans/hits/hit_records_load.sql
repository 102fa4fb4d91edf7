-- uses: hit_records
SELECT line_id, logged_hour::DATE AS day, site, page, hits, extra FROM hit_records

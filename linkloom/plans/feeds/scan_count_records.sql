-- uses: hit_records
SELECT site, page, hits, extra FROM hit_records

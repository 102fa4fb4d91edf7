-- uses: hit_records
SELECT logged_hour::DATE AS day, hour(logged_hour)::INTEGER AS hour, prefix, count(*) AS n_lines,
       sum(hits)::BIGINT AS total, count(*) FILTER (received_at > logged_hour + INTERVAL 3 HOUR) AS n_late
FROM hit_records
WHERE logged_hour IS NOT NULL
GROUP BY ALL

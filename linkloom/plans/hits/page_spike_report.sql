-- uses: hit_records
WITH daily AS (
    SELECT logged_hour::DATE AS day, site, page, sum(hits) AS total
    FROM hit_records WHERE logged_hour IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT today.day, count(*) AS n_days
    FROM (SELECT DISTINCT day FROM daily) AS today
    JOIN (SELECT DISTINCT day FROM daily) AS past ON today.day - past.day BETWEEN 1 AND 7
    GROUP BY today.day
)
SELECT today.day, today.site, today.page, today.total::BIGINT AS total,
       coalesce(sum(past.total), 0) / n_days AS baseline
FROM daily AS today JOIN weeks ON weeks.day = today.day
LEFT JOIN daily AS past ON today.site = past.site AND today.page = past.page AND today.day - past.day BETWEEN 1 AND 7
GROUP BY today.day, today.site, today.page, today.total, n_days
HAVING today.total >= 100 AND today.total * n_days >= 5 * coalesce(sum(past.total), 0)

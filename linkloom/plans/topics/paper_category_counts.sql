WITH merged AS (
    SELECT period, list_distinct(flatten(list(coalesce(categories, [])))) AS listed,
           count(*) OVER (PARTITION BY period) AS n_in_period
    FROM papers
    WHERE paper_id IS NOT NULL AND period IS NOT NULL
    GROUP BY period, paper_id
)
SELECT period, category, count(*) AS n_papers, count(*) FILTER (len(listed) > 1) AS n_cross_listed,
       count(*) / max(n_in_period) AS share
FROM (SELECT *, unnest(listed) AS category FROM merged)
GROUP BY ALL

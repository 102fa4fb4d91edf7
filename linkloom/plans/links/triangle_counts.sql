WITH near AS (SELECT src, dst FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
corners AS (
    SELECT x.src, count(*) AS n
    FROM near x JOIN near y ON x.src = y.src AND x.dst < y.dst JOIN near z ON z.src = x.dst AND z.dst = y.dst
    GROUP BY ALL
)
SELECT src AS node, degree, coalesce(n, 0) AS triangles,
       if(degree > 1, 2 * triangles / (degree * (degree - 1)), 0) AS clustering
FROM (SELECT src, count(*) AS degree FROM near GROUP BY src) LEFT JOIN corners USING (src)

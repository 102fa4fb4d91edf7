-- uses: stored_weights
WITH leaders AS (
    SELECT DISTINCT period, topic_id, word
    FROM stored_weights LEFT JOIN (SELECT id, lower(min(term)) AS word FROM vocabulary GROUP BY id) ON term_id = id
    QUALIFY row_number() OVER (PARTITION BY period, topic_id ORDER BY round(weight, 9) DESC, term_id) <= 10
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders
    FROM (
        SELECT DISTINCT paper_id,
               unnest(regexp_extract_all(lower(concat_ws(' ', title, abstract)), '[\p{L}\p{Nd}-]+')) AS word
        FROM papers WHERE paper_id IS NOT NULL
    )
    WHERE word IN (SELECT word FROM leaders)
),
scores AS (
    SELECT a, b, if(together = n, 1, ln(n * together / apart) / ln(n / together)) AS score
    FROM (
        SELECT x.word AS a, y.word AS b, count(*) AS together, any_value(x.holders * y.holders) AS apart
        FROM held AS x JOIN held AS y ON x.paper_id = y.paper_id AND x.word < y.word GROUP BY a, b
    ), (SELECT count(DISTINCT paper_id) AS n FROM papers)
)
SELECT x.period, x.topic_id, count(DISTINCT x.word)::INTEGER AS n_words,
       avg(coalesce(score, -1)) FILTER (y.word IS NOT NULL) AS coherence
FROM leaders AS x
LEFT JOIN leaders AS y ON x.period = y.period AND x.topic_id = y.topic_id AND x.word < y.word
LEFT JOIN scores ON a = x.word AND b = y.word
GROUP BY x.period, x.topic_id

, daily AS (
    SELECT *, 'day_' || regexp_replace(w_end, '[^A-Za-z0-9]', '', 'g') AS doc_id
    FROM valid WHERE category = 'DAILY_HASHTAGS'
), elements AS (
    SELECT doc_id, publish_time, seq, e."key" AS "key", e.tag AS tag, e.score AS score
    FROM (SELECT doc_id, publish_time, seq, unnest(collection) AS e FROM daily)
)

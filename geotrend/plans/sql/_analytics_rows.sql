{topic_posts}
, used AS (
    SELECT *, row_number() OVER (PARTITION BY coalesce(event_id, chr(0) || message_id)
                                 ORDER BY publish_time NULLS LAST, message_id NULLS LAST) AS rn
    FROM posts WHERE hashtags IS NOT NULL
), occ AS (
    SELECT make_timestamp(CAST(floor(ts_seconds) * 1000000 AS BIGINT)) AS ts, h.tag AS tag, h."key" AS "key"
    FROM (SELECT ts_seconds, unnest(hashtags) AS h FROM used WHERE rn = 1 AND ts_seconds IS NOT NULL)
    WHERE h.tag IS NOT NULL AND h."key" IS NOT NULL
), daily AS (
    SELECT time_bucket(INTERVAL 1 DAY, ts) AS window_start, "key", tag, count(*) AS score FROM occ GROUP BY ALL
), activity AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS score FROM occ GROUP BY ALL
), half AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS window_start, "key", tag, count(*) AS score FROM occ GROUP BY ALL
), trends AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, "key", tag) AS rank FROM half
)
, analytics AS (
SELECT 'DAILY_HASHTAGS' AS category, window_start, window_start + INTERVAL 1 DAY AS window_end,
       CAST(NULL AS INTEGER) AS rank, "key", tag, score FROM daily
UNION ALL
SELECT 'GLOBAL_EVENTS', window_start, window_start + INTERVAL 5 MINUTE, NULL, NULL, NULL, score FROM activity
UNION ALL
SELECT 'TRENDING_HASHTAGS', window_start, window_start + INTERVAL 30 MINUTE, CAST(rank AS INTEGER), "key", tag, score
FROM trends WHERE rank <= 5
)

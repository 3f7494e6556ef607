{analytics_rows}
, numbered AS (
    SELECT *, CAST((row_number() OVER (PARTITION BY window_start ORDER BY "key", tag) - 1) // 50 AS INTEGER) AS batch,
           row_number() OVER (PARTITION BY window_start ORDER BY "key", tag) AS n
    FROM analytics WHERE category = 'DAILY_HASHTAGS'
)
SELECT 'GLOBAL_EVENTS' AS category, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end, CAST(NULL AS INTEGER) AS batch,
       (epoch_ms(window_end) - 1) / 1000.0 AS "timestamp", score AS snapshot, CAST(NULL AS BIGINT) AS events,
       CAST(NULL AS STRUCT("key" VARCHAR, tag VARCHAR, score BIGINT)[]) AS collection
FROM analytics WHERE category = 'GLOBAL_EVENTS'
UNION ALL
SELECT 'TRENDING_HASHTAGS', strftime(window_start, '%Y-%m-%d %H:%M:%S'), strftime(window_end, '%Y-%m-%d %H:%M:%S'),
       NULL, (epoch_ms(window_end) - 1) / 1000.0, NULL, NULL,
       list({'key': "key", 'tag': tag, 'score': score} ORDER BY rank)
FROM analytics WHERE category = 'TRENDING_HASHTAGS'
GROUP BY window_start, window_end
UNION ALL
SELECT 'DAILY_HASHTAGS', strftime(window_start, '%Y-%m-%d %H:%M:%S'), strftime(window_end, '%Y-%m-%d %H:%M:%S'),
       batch, (epoch_ms(window_end) - 1) / 1000.0, NULL, sum(score),
       list({'key': "key", 'tag': tag, 'score': score} ORDER BY n)
FROM numbered
GROUP BY window_start, window_end, batch

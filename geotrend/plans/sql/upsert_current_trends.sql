{result_log}
SELECT w_start AS window_start, w_end AS window_end, collection AS hashtags
FROM valid WHERE category = 'TRENDING_HASHTAGS'
ORDER BY w_end DESC NULLS LAST, publish_time DESC NULLS LAST, seq DESC NULLS LAST
LIMIT 1

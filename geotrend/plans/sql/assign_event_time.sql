{topic_posts}
SELECT message_id, event_id, make_timestamp(CAST(floor(ts_seconds) * 1000000 AS BIGINT)) AS ts, publish_time
FROM posts

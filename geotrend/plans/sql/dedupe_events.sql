{topic_posts}
SELECT event_id, message_id, publish_time, copies
FROM (SELECT event_id, message_id, publish_time,
             count(*) OVER (PARTITION BY coalesce(event_id, chr(0) || message_id)) AS copies,
             row_number() OVER (PARTITION BY coalesce(event_id, chr(0) || message_id)
                                ORDER BY publish_time NULLS LAST, message_id NULLS LAST) AS rn
      FROM posts)
WHERE rn = 1

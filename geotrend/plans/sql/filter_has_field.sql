WITH t AS (SELECT message_id, try(decode(data)) AS txt FROM topic_messages)
SELECT message_id, try(json_type(txt, '$.venue')) = 'NULL' AS venue_is_null
FROM t
WHERE coalesce(try(json_type(txt)), '') = 'OBJECT' AND coalesce(list_contains(try(json_keys(txt)), 'venue'), false)

WITH t AS (
    SELECT message_id, publish_time, map_extract_value(attributes, 'event_id') AS attr_id,
           try(decode(data)) AS txt
    FROM topic_messages
), posts AS (
    SELECT message_id, publish_time, txt,
           coalesce(attr_id, json_extract_string(txt, '$.id')) AS event_id,
           TRY_CAST(json_extract(txt, '$.timestamp') AS DOUBLE) AS ts_seconds,
           TRY_CAST(json_extract(txt, '$.hashtags') AS STRUCT(tag VARCHAR, "key" VARCHAR)[]) AS hashtags
    FROM t
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)

WITH t AS (
    SELECT message_id, seq, publish_time, try(decode(data)) AS txt FROM result_messages
), env AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
    FROM t
), routed AS (
    SELECT message_id, seq, publish_time, obj,
           json_extract_string(obj, '$.category') AS category,
           CASE WHEN obj IS NULL OR json_type(obj, '$.category') IS NULL OR json_type(obj, '$.category') = 'NULL'
                     OR json_type(obj, '$.output') IS NULL OR json_type(obj, '$.output') <> 'OBJECT' THEN 'bad_format'
                WHEN json_extract_string(obj, '$.category') NOT IN ('GLOBAL_EVENTS', 'DAILY_HASHTAGS', 'TRENDING_HASHTAGS')
                     THEN 'unknown_category' END AS reject_reason
    FROM env
), valid AS (
    SELECT DISTINCT ON (message_id) message_id, seq, publish_time, category,
           json_extract_string(obj, '$.output.window.start') AS w_start,
           json_extract_string(obj, '$.output.window.end') AS w_end,
           TRY_CAST(json_extract(obj, '$.output.snapshot') AS BIGINT) AS snapshot,
           TRY_CAST(json_extract(obj, '$.output.events') AS BIGINT) AS events,
           TRY_CAST(json_extract(obj, '$.output.collection') AS STRUCT("key" VARCHAR, tag VARCHAR, score BIGINT)[]) AS collection
    FROM routed WHERE reject_reason IS NULL
    ORDER BY message_id
)

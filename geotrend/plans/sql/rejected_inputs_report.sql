{push_points}
, status_reasons AS (
    SELECT 'statuses' AS source,
           CASE WHEN NOT coalesce(len(coordinates.coordinates) >= 2 AND coordinates.coordinates[1] IS NOT NULL
                                  AND coordinates.coordinates[2] IS NOT NULL, false) THEN 'no_coordinates'
                WHEN NOT (coordinates.coordinates[1] BETWEEN -180 AND 180 AND coordinates.coordinates[2] BETWEEN -90 AND 90)
                     THEN 'out_of_box'
                WHEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') IS NULL THEN 'bad_created_at' END AS reason
    FROM statuses
), topic_reasons AS (
    SELECT 'topic_messages' AS source,
           CASE WHEN try(decode(data)) IS NULL THEN 'bad_utf8'
                WHEN coalesce(try(json_type(try(decode(data)))), '') <> 'OBJECT' THEN 'bad_json' END AS reason
    FROM topic_messages
), result_text AS (
    SELECT CASE WHEN coalesce(try(json_type(try(decode(data)))), '') = 'OBJECT' THEN try(decode(data)) END AS obj
    FROM result_messages
), result_reasons AS (
    SELECT 'result_messages' AS source,
           CASE WHEN obj IS NULL OR json_type(obj, '$.category') IS NULL OR json_type(obj, '$.category') = 'NULL'
                     OR json_type(obj, '$.output') IS NULL OR json_type(obj, '$.output') <> 'OBJECT' THEN 'bad_format'
                WHEN json_extract_string(obj, '$.category') NOT IN ('GLOBAL_EVENTS', 'DAILY_HASHTAGS', 'TRENDING_HASHTAGS')
                     THEN 'unknown_category' END AS reason
    FROM result_text
), all_reasons AS (
    SELECT * FROM status_reasons
    UNION ALL SELECT * FROM topic_reasons
    UNION ALL SELECT 'push_requests', reject_reason FROM points
    UNION ALL SELECT * FROM result_reasons
)
SELECT source, reason, count(*) AS n FROM all_reasons WHERE reason IS NOT NULL GROUP BY ALL

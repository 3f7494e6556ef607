{push_points}
SELECT request_id, message_id,
       CASE WHEN reason0 IS NULL THEN json_extract_string(txt, '$.id') END AS id,
       CASE WHEN reason0 IS NULL THEN TRY_CAST(json_extract(txt, '$.timestamp') AS DOUBLE) END AS "timestamp",
       CASE WHEN reason0 IS NULL THEN TRY_CAST(json_extract(txt, '$.hashtags') AS STRUCT(tag VARCHAR, "key" VARCHAR)[]) END AS hashtags,
       CASE WHEN reason0 IS NULL THEN TRY_CAST(json_extract(txt, '$.coordinates') AS DOUBLE[]) END AS coordinates,
       reason0 AS reject_reason
FROM pts

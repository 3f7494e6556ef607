WITH b AS (
    SELECT request_id, received_at, body,
           body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS is_obj
    FROM push_requests
), m AS (
    SELECT *, CASE WHEN is_obj AND json_type(body, '$.message') = 'OBJECT' THEN json_extract(body, '$.message') END AS msg
    FROM b
), d AS (
    SELECT *, json_extract_string(msg, '$.messageId') AS message_id,
           CASE WHEN json_type(msg, '$.data') IS NOT NULL AND json_type(msg, '$.data') <> 'NULL'
                THEN json_extract_string(msg, '$.data') END AS data64
    FROM m
), dec AS (
    SELECT *, CASE WHEN regexp_full_match(data64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN try(from_base64(data64)) END AS raw
    FROM d
), txt AS (
    SELECT *, try(decode(raw)) AS txt FROM dec
), pts AS (
    SELECT request_id, received_at, message_id, txt,
           CASE WHEN NOT is_obj THEN 'no_body'
                WHEN msg IS NULL THEN 'no_message'
                WHEN data64 IS NULL THEN 'no_data'
                WHEN raw IS NULL THEN 'bad_base64'
                WHEN txt IS NULL THEN 'bad_utf8'
                WHEN coalesce(try(json_type(txt)), '') <> 'OBJECT' THEN 'bad_json' END AS reason0
    FROM txt
), located AS (
    SELECT *, CASE WHEN reason0 IS NULL THEN TRY_CAST(json_extract(txt, '$.coordinates') AS DOUBLE[]) END AS coords FROM pts
), points AS (
    SELECT request_id, message_id,
           coalesce(reason0, CASE WHEN coords IS NULL OR len(coords) <> 2 OR coords[1] IS NULL OR coords[2] IS NULL
                                  THEN 'no_coordinates' END) AS reject_reason,
           received_at, txt, coords
    FROM located
), good AS (
    SELECT request_id, message_id, json_extract_string(txt, '$.id') AS id,
           coalesce(make_timestamp(CAST(floor(TRY_CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) * 1000000 AS BIGINT)), received_at) AS ts,
           coords[1] AS lon, coords[2] AS lat
    FROM points WHERE reject_reason IS NULL
)

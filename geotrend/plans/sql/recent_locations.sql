{push_points}
, firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(message_id, chr(0) || CAST(request_id AS VARCHAR))
                                                ORDER BY request_id) AS rn FROM good)
    WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, request_id DESC) AS INTEGER) AS rank,
       request_id, message_id, ts, lon, lat
FROM firsts
ORDER BY ts DESC, request_id DESC
LIMIT 100000

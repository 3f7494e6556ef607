{push_points}
, firsts AS (
    SELECT request_id, message_id, ts, lon, lat
    FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(message_id, chr(0) || CAST(request_id AS VARCHAR))
                                       ORDER BY request_id) AS rn FROM good)
    WHERE rn = 1
)

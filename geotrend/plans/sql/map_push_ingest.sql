{push_points}
SELECT p.request_id, p.message_id, g.id, g.ts, g.lon, g.lat, p.reject_reason
FROM points p LEFT JOIN good g USING (request_id)

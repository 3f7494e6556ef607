{firsts}
, cluster_input AS (
    SELECT request_id AS id, lon, lat FROM firsts ORDER BY ts DESC, request_id DESC LIMIT 100000
)
{boxes}
SELECT r.request_id,
       CAST(coalesce(sum(CASE WHEN v.point_count > 1 THEN v.point_count ELSE 0 END), 0) AS BIGINT) AS clustered,
       CAST(coalesce(sum(v.point_count), 0) AS BIGINT) AS total
FROM viewport_requests r LEFT JOIN in_view v USING (request_id)
GROUP BY r.request_id

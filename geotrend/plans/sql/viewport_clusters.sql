{firsts}
, cluster_input AS (
    SELECT request_id AS id, lon, lat FROM firsts ORDER BY ts DESC, request_id DESC LIMIT 100000
)
{boxes}
SELECT request_id, cluster_id, lon, lat, point_count FROM in_view

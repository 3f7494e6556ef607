{firsts}
, cluster_input AS (SELECT request_id AS id, lon, lat FROM firsts)
{boxes}
SELECT request_id, cluster_id, lon, lat, point_count FROM in_view

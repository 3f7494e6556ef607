{firsts}
, cluster_input AS (SELECT request_id AS id, lon, lat FROM firsts)
, levels AS (SELECT * FROM (VALUES (2), (5), (8)) AS t(zoom))
{walk}

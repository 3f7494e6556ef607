, levels AS (SELECT DISTINCT CAST(least(greatest(floor(zoom), 0), 30) AS INTEGER) AS zoom FROM viewport_requests)
{walk}
, boxes AS (
    SELECT request_id, CAST(least(greatest(floor(zoom), 0), 30) AS INTEGER) AS zoom,
           ((west + 180) % 360 + 360) % 360 - 180 AS w,
           CASE WHEN east = 180 THEN 180.0 ELSE ((east + 180) % 360 + 360) % 360 - 180 END AS e,
           least(greatest(south, -90), 90) AS s, least(greatest(north, -90), 90) AS n,
           east - west >= 360 AS all_lon
    FROM viewport_requests
), in_view AS (
    SELECT b.request_id, c.cluster_id, c.lon, c.lat, c.point_count
    FROM boxes b JOIN clusters c USING (zoom)
    WHERE (b.all_lon OR (b.w <= b.e AND c.lon BETWEEN b.w AND b.e) OR (b.w > b.e AND (c.lon >= b.w OR c.lon <= b.e)))
      AND c.lat BETWEEN b.s AND b.n
)

, projected AS (
    SELECT z.zoom, c.id, c.lon, c.lat, c.lon / 360 + 0.5 AS x,
           CASE WHEN sin(radians(c.lat)) >= 1 THEN 0.0
                WHEN sin(radians(c.lat)) <= -1 THEN 1.0
                ELSE least(greatest(0.5 - ln((1 + sin(radians(c.lat))) / (1 - sin(radians(c.lat)))) / (4 * pi()), 0.0), 1.0)
           END AS y,
           70.0 / (512 * pow(2, z.zoom)) AS r
    FROM cluster_input c CROSS JOIN levels z
), steps AS MATERIALIZED (
    WITH RECURSIVE walk(zoom, id, x, y, r, seed) USING KEY (zoom, id) AS (
        SELECT zoom, id, x, y, r, CAST(NULL AS BIGINT) FROM projected
        UNION
        SELECT s.zoom, s.id, s.x, s.y, s.r, n.sid
        FROM recurring.walk s
        JOIN (SELECT zoom, max(id) AS sid, arg_max(x, id) AS sx, arg_max(y, id) AS sy
              FROM recurring.walk WHERE seed IS NULL GROUP BY zoom) n USING (zoom)
        WHERE s.seed IS NULL AND (s.x - n.sx) * (s.x - n.sx) + (s.y - n.sy) * (s.y - n.sy) <= s.r * s.r
    )
    SELECT * FROM walk
), clusters AS (
    SELECT CAST(s.zoom AS INTEGER) AS zoom, s.seed AS cluster_id,
           CASE WHEN count(*) = 1 THEN max(p.lon) ELSE (avg(s.x) - 0.5) * 360 END AS lon,
           CASE WHEN count(*) = 1 THEN max(p.lat) ELSE degrees(atan(sinh(pi() * (1 - 2 * avg(s.y))))) END AS lat,
           count(*) AS point_count
    FROM steps s JOIN projected p USING (zoom, id)
    GROUP BY s.zoom, s.seed
)

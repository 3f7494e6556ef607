SELECT id, lon, lat
FROM (SELECT id, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat,
             len(coordinates.coordinates) AS n
      FROM statuses)
WHERE n >= 2 AND lon IS NOT NULL AND lat IS NOT NULL
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90

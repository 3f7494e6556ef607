SELECT id, ingested_at
FROM statuses
WHERE coordinates IS NOT NULL AND coordinates.coordinates IS NOT NULL

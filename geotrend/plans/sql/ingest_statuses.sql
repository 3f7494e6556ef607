SELECT id, created_at,
       list_transform(entities.hashtags, lambda h: h.text) AS hashtag_texts,
       coordinates.coordinates[1] AS lon,
       coordinates.coordinates[2] AS lat,
       ingested_at
FROM statuses

SELECT id, CAST(len(entities.hashtags) AS INTEGER) AS n_hashtags
FROM statuses
WHERE entities IS NOT NULL AND len(entities.hashtags) > 0

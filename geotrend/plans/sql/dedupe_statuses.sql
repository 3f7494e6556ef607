SELECT id, ingested_at, text, copies
FROM (SELECT id, ingested_at, text,
             count(*) OVER (PARTITION BY id) AS copies,
             row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS LAST, text NULLS LAST) AS rn
      FROM statuses)
WHERE rn = 1

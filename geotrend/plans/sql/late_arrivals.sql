WITH timed AS (
    SELECT id, text, ingested_at,
           try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts
    FROM statuses
), first AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS LAST, text NULLS LAST) AS rn
    FROM timed WHERE ts IS NOT NULL
)
SELECT CAST(ts AS DATE) AS day,
       count(*) AS n_statuses,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 > 600) AS n_late,
       CAST(floor(max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6)) AS BIGINT) AS max_delay_seconds
FROM first WHERE rn = 1
GROUP BY 1

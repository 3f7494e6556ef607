{result_log}
, updates AS (
    SELECT w_start AS window_start, publish_time, seq, e."key" AS "key", e.tag AS tag, e.score AS score
    FROM (SELECT w_start, publish_time, seq, unnest(collection) AS e
          FROM valid WHERE category = 'TRENDING_HASHTAGS' AND w_start IS NOT NULL AND collection IS NOT NULL)
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, "key", tag
                                 ORDER BY publish_time DESC NULLS LAST, seq DESC NULLS LAST, score DESC) AS rn
    FROM updates WHERE "key" IS NOT NULL AND tag IS NOT NULL AND score IS NOT NULL
), ranked AS (
    SELECT window_start, "key", tag, score,
           row_number() OVER (PARTITION BY window_start ORDER BY score DESC, "key", tag) AS rank
    FROM latest WHERE rn = 1
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, "key", tag, score FROM ranked WHERE rank <= 5

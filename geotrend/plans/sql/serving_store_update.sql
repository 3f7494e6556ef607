{result_log}
{daily_elements}
, activity AS (
    SELECT 'snap_' || regexp_replace(w_end, '[^A-Za-z0-9]', '', 'g') AS doc_id, sum(coalesce(snapshot, 0)) AS value
    FROM valid WHERE category = 'GLOBAL_EVENTS' GROUP BY 1
), totals AS (
    SELECT doc_id, sum(coalesce(events, 0)) AS value FROM daily GROUP BY 1
), tags AS (
    SELECT doc_id, "key", tag, score
    FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, "key"
                                       ORDER BY publish_time DESC NULLS LAST, seq DESC NULLS LAST,
                                                score DESC NULLS LAST, tag ASC NULLS LAST) AS rn
          FROM elements WHERE "key" IS NOT NULL)
    WHERE rn = 1
), winner AS (
    SELECT collection FROM valid WHERE category = 'TRENDING_HASHTAGS'
    ORDER BY w_end DESC NULLS LAST, publish_time DESC NULLS LAST, seq DESC NULLS LAST LIMIT 1
), current AS (
    SELECT unnest(collection) AS e, generate_subscripts(collection, 1) AS pos FROM winner
)
SELECT 'events' AS collection, doc_id, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS "key",
       CAST(NULL AS VARCHAR) AS tag, value FROM activity
UNION ALL SELECT 'daily', doc_id, NULL, NULL, NULL, value FROM totals
UNION ALL SELECT 'daily_hashtags', doc_id, NULL, "key", tag, coalesce(score, 0) FROM tags
UNION ALL SELECT 'trends', 'current', CAST(pos AS INTEGER), e."key", e.tag, coalesce(e.score, 0) FROM current

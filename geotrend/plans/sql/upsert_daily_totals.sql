{result_log}
{daily_elements}
, latest AS (
    SELECT doc_id, score,
           row_number() OVER (PARTITION BY doc_id, "key", tag
                              ORDER BY publish_time DESC NULLS LAST, seq DESC NULLS LAST, score DESC NULLS LAST) AS rn
    FROM elements WHERE "key" IS NOT NULL AND score IS NOT NULL
), occ AS (
    SELECT doc_id, sum(score) AS occurrences FROM latest WHERE rn = 1 GROUP BY 1
), totals AS (
    SELECT doc_id, max(w_end) AS window_end, sum(coalesce(events, 0)) AS processed_events FROM daily GROUP BY 1
)
SELECT t.doc_id, t.window_end, t.processed_events, CAST(coalesce(o.occurrences, 0) AS BIGINT) AS occurrences
FROM totals t LEFT JOIN occ o USING (doc_id)

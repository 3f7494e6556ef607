{result_log}
{daily_elements}
SELECT doc_id, "key", tag, score
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, "key"
                                   ORDER BY publish_time DESC NULLS LAST, seq DESC NULLS LAST,
                                            score DESC NULLS LAST, tag ASC NULLS LAST) AS rn
      FROM elements WHERE "key" IS NOT NULL)
WHERE rn = 1

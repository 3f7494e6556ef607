{result_log}
SELECT 'snap_' || regexp_replace(w_end, '[^A-Za-z0-9]', '', 'g') AS doc_id,
       arg_max(w_start, (publish_time, seq)) AS window_start,
       arg_max(w_end, (publish_time, seq)) AS window_end,
       sum(coalesce(snapshot, 0)) AS events
FROM valid WHERE category = 'GLOBAL_EVENTS'
GROUP BY 1

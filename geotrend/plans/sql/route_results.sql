{result_log}
SELECT message_id, seq,
       CASE WHEN reject_reason IS NULL THEN category ELSE 'reject' END AS route,
       reject_reason,
       CASE WHEN reject_reason IS NULL THEN json_extract_string(obj, '$.output.window.end') END AS window_end
FROM routed

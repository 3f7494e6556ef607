{analytics_rows}
SELECT category, window_start, window_end, rank, "key", tag, score FROM analytics

{fixed_levels}
SELECT zoom, cluster_id, point_count,
       CASE WHEN point_count = 1 THEN 'point' WHEN point_count < 100 THEN 'small'
            WHEN point_count < 750 THEN 'medium' ELSE 'large' END AS tier,
       CASE WHEN point_count <= 1 THEN NULL
            WHEN point_count < 1000 THEN CAST(point_count AS VARCHAR)
            WHEN point_count < 10000 THEN
                CASE WHEN (point_count + 50) // 100 % 10 = 0 THEN CAST((point_count + 50) // 1000 AS VARCHAR)
                     ELSE CAST((point_count + 50) // 1000 AS VARCHAR) || '.' || CAST((point_count + 50) // 100 % 10 AS VARCHAR)
                END || 'k'
            ELSE CAST((point_count + 500) // 1000 AS VARCHAR) || 'k' END AS label
FROM clusters

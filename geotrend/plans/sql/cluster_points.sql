{fixed_levels}
SELECT zoom, cluster_id, lon, lat, point_count FROM clusters

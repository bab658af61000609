SELECT cluster_size, system_count, count(*) AS member_count, count(*) * (cluster_size - 1) AS merged_rows,
    sum(cluster_size) / sum(sum(cluster_size)) OVER () AS row_share
FROM ${key_clusters}
GROUP BY cluster_size, system_count

SELECT sources, count(*) AS member_count, sum(cluster_size)::BIGINT AS row_count,
    count(*) / sum(count(*)) OVER () AS share
FROM ${key_clusters}
GROUP BY sources

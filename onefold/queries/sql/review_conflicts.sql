WITH verdicts AS ${pair_verdicts},
edges AS (SELECT low_id AS a, high_id AS b FROM verdicts WHERE is_match),
clusters AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM ${lowest_reachable})
SELECT low_id, high_id, review_id, low.cluster_id, low.cluster_size
FROM verdicts JOIN clusters low ON low.id = low_id JOIN clusters high ON high.id = high_id
WHERE NOT is_match AND low.cluster_id = high.cluster_id

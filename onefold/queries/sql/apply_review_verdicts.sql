WITH people AS (
    SELECT *, nullif(match_key, '') AS own_key, row_number() OVER (
        ORDER BY coalesce(list_position(['source_a', 'source_c', 'source_b'], source_system), 4),
            staged_at DESC, source_system, source_member_id, id
    ) AS place
    FROM members_staged
), decided AS (
    SELECT low_id, high_id, is_match, low.own_key = high.own_key AS same_key,
        if(low.place < high.place, high_id, low_id) AS worse_id
    FROM ${pair_verdicts} JOIN people low ON low.id = low_id JOIN people high ON high.id = high_id
), edges AS (
    SELECT id AS a, id AS b FROM people
    UNION ALL
    SELECT low_id, high_id FROM decided WHERE is_match
    UNION ALL
    SELECT id, min(id) OVER (PARTITION BY own_key) FROM people
    WHERE own_key IS NOT NULL AND id NOT IN (SELECT worse_id FROM decided WHERE same_key AND NOT is_match)
), clusters AS ${lowest_reachable},
conflicts AS (
    SELECT low.cluster_id, count(*) AS denied
    FROM decided JOIN clusters low ON low.id = low_id JOIN clusters high ON high.id = high_id
    WHERE NOT is_match AND low.cluster_id = high.cluster_id
    GROUP BY ALL
)
SELECT cluster_id, id AS winner_id, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    count(*) OVER same_cluster AS source_count, count(DISTINCT own_key) OVER same_cluster AS key_count,
    coalesce(denied, 0) AS open_conflicts
FROM people JOIN clusters USING (id) LEFT JOIN conflicts USING (cluster_id)
WINDOW same_cluster AS (PARTITION BY cluster_id)
QUALIFY place = min(place) OVER same_cluster

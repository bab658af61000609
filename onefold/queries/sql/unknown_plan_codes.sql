SELECT plan_code, count(*) AS row_count, count(DISTINCT match_key) AS member_count,
    list_sort(list(DISTINCT source_system)) AS source_systems, min(staged_at) AS first_seen, max(staged_at) AS last_seen
FROM members_staged
WHERE plan_code NOT IN ('PPO_GOLD', 'HMO_SILVER', 'EPO_BRONZE', 'MEDICARE_A')
GROUP BY ALL

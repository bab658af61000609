-- One row per non-empty match key.
SELECT match_key, count(*) AS cluster_size, count(DISTINCT source_system) AS system_count,
    string_agg(DISTINCT source_system, '+' ORDER BY source_system) AS sources
FROM members_staged
WHERE match_key <> ''
GROUP BY ALL

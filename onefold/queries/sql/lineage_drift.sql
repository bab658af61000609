WITH stored AS (
    SELECT source_system, source_member_id, list_sort(list(DISTINCT golden_id)) AS ids
    FROM member_sources GROUP BY ALL
), rebuilt AS (
    SELECT source_system, source_member_id, list_sort(list(DISTINCT golden_id)) AS ids
    FROM ${lineage_rebuild} GROUP BY ALL
)
SELECT source_system, source_member_id,
    CASE WHEN stored.ids IS NULL THEN 'added' WHEN rebuilt.ids IS NULL THEN 'dropped' ELSE 'moved' END AS status,
    coalesce(stored.ids, []) AS old_golden_ids, coalesce(rebuilt.ids, []) AS new_golden_ids
FROM stored FULL JOIN rebuilt USING (source_system, source_member_id)
WHERE stored.ids IS DISTINCT FROM rebuilt.ids

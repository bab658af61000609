SELECT source_system, source_member_id,
    CASE WHEN golden_id IS NOT NULL THEN 'golden' WHEN id IS NOT NULL THEN 'staged_only' ELSE 'not_found' END AS status,
    id AS staged_id, match_key,
    golden_id, gold.first_name, gold.last_name, gold.date_of_birth, gold.zip_code, gold.plan_code
FROM (SELECT DISTINCT source_system, source_member_id FROM member_changes)
LEFT JOIN members_staged USING (source_system, source_member_id)
LEFT JOIN members_golden gold USING (match_key)

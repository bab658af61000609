SELECT DISTINCT golden_id, source_system, source_member_id, TIMESTAMP '2025-01-01 00:00:00' AS linked_at
FROM members_staged JOIN members_golden USING (match_key)

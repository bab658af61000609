WITH winners AS ${golden_records}
SELECT golden_id AS stored_golden_id, 'kept' AS action, * EXCLUDE (golden_id)
FROM members_golden ANTI JOIN winners USING (match_key)
UNION ALL BY NAME
SELECT golden_id AS stored_golden_id, 'updated' AS action, match_key,
    winners.first_name, winners.last_name, winners.source_count, winners.last_seen,
    gold.date_of_birth, gold.ssn_last4, gold.zip_code, gold.plan_code, gold.first_seen, gold.created_at
FROM members_golden gold JOIN winners USING (match_key)
UNION ALL BY NAME
SELECT 'inserted' AS action, *, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM winners ANTI JOIN members_golden USING (match_key)

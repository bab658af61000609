SELECT id AS stored_id, source_system, source_member_id, first_name, last_name, date_of_birth, ssn_last4, zip_code,
    plan_code, match_key, staged_at
FROM members_staged
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS staged_at
FROM ${silver_transform} ANTI JOIN members_staged USING (source_system, source_member_id)

-- Silver after the change log. Only kept rows have an id.
WITH effective AS (
    SELECT *
    FROM ${latest_changes}
    LEFT JOIN (SELECT source_system, source_member_id, max(staged_at) AS newest FROM members_staged GROUP BY ALL)
        USING (source_system, source_member_id)
    WHERE (changed_at < newest) IS NOT TRUE
)
SELECT *, 'kept' AS action FROM members_staged ANTI JOIN effective USING (source_system, source_member_id)
UNION ALL BY NAME
SELECT source_system, source_member_id, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    lower(last_name) || '|' || date_of_birth::TEXT || '|' || coalesce(ssn_last4, 'unknown') AS match_key,
    changed_at AS staged_at, if(newest IS NULL, 'inserted', 'updated') AS action
FROM effective
WHERE change_type <> 'delete'

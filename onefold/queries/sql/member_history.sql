WITH instants AS (
    SELECT *, if(change_type = 'delete', NULL, (first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code))
        AS record
    FROM ${usable_changes}
    QUALIFY row_number() OVER (PARTITION BY source_system, source_member_id, changed_at ORDER BY change_id DESC) = 1
), boundaries AS (
    SELECT * FROM instants
    QUALIFY record IS NULL
        OR record IS DISTINCT FROM lag(record) OVER (PARTITION BY source_system, source_member_id ORDER BY changed_at)
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY source_system, source_member_id ORDER BY changed_at) AS valid_to
    FROM boundaries
)
SELECT source_system, source_member_id,
    row_number() OVER (PARTITION BY source_system, source_member_id ORDER BY changed_at) AS version_no,
    first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans
WHERE change_type <> 'delete'

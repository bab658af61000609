WITH conformed AS (SELECT * FROM ${conformed_rows} WHERE expected_keys IS NOT NULL),
complete AS (SELECT * FROM conformed WHERE date_of_birth IS NOT NULL AND first_name <> '' AND last_name <> ''),
limited AS (
    SELECT id, source_system,
        unnest(['source_member_id', 'first_name', 'last_name', 'ssn_last4', 'plan_code', 'match_key']) AS name,
        unnest([source_member_id, first_name, last_name, ssn_last4, plan_code, match_key]) AS text,
        unnest([50, 100, 100, 4, 20, 200]) AS allowed
    FROM complete
)
SELECT id, name || '_too_long' AS violation, source_system, length(text)::INT AS value_length
FROM limited WHERE length(text) > allowed
UNION ALL SELECT id, 'bad_date', source_system, NULL FROM conformed WHERE bad_date
UNION ALL SELECT id, 'missing_id', source_system, NULL FROM complete WHERE source_member_id IS NULL

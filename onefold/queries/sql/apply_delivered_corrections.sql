WITH records AS (
    SELECT * EXCLUDE (source_system, surplus),
        ssn IS NOT NULL AS has_ssn, zip IS NOT NULL AS has_zip, plan IS NOT NULL AS has_plan
    FROM ${ingest_csv_deliveries}
    UNION ALL BY NAME
    SELECT * EXCLUDE (payload_keys), list_contains(payload_keys, 'ssnLast4') AS has_ssn,
        list_contains(payload_keys, 'zipCode') AS has_zip, list_contains(payload_keys, 'plan') AS has_plan
    FROM ${ingest_json_deliveries}
), members_raw AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS change_id, source_system, delivered_at AS changed_at,
        has_ssn, has_zip, has_plan,
        json_object(
            'member_id', member_id, 'id', member_id, 'memberIdentifier', member_id,
            'first_name', first_name, 'firstName', first_name, 'givenName', first_name,
            'last_name', last_name, 'lastName', last_name, 'familyName', last_name,
            'date_of_birth', birth_date, 'dob', birth_date, 'birthDate', birth_date,
            'ssn_last4', ssn, 'ssnLast4', ssn, 'taxIdLast4', ssn,
            'zip', zip, 'zipCode', zip, 'postal_code', zip,
            'plan_code', plan, 'plan', plan, 'planName', plan
        )::TEXT AS raw_payload
    FROM records JOIN feed_files USING (file_id)
), sightings AS (
    SELECT *, 'update' AS change_type FROM ${conformed_rows} WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, staged_at AS changed_at, true AS has_ssn, true AS has_zip, true AS has_plan FROM members_staged
), member_changes AS (
    -- Each optional value is that of the last record, delivered or stored, that has a field for it.
    SELECT * REPLACE (
        coalesce(last_value(if(has_ssn, [ssn_last4], NULL) IGNORE NULLS) OVER so_far, [ssn_last4])[1] AS ssn_last4,
        coalesce(last_value(if(has_zip, [zip_code], NULL) IGNORE NULLS) OVER so_far, [zip_code])[1] AS zip_code,
        coalesce(last_value(if(has_plan, [plan_code], NULL) IGNORE NULLS) OVER so_far, [plan_code])[1] AS plan_code
    )
    FROM sightings
    WINDOW so_far AS (PARTITION BY source_system, source_member_id ORDER BY changed_at, change_id NULLS FIRST, id DESC)
    QUALIFY change_type = 'update'
)
SELECT * FROM ${cdc_merge_silver} WHERE action <> 'kept'

-- The three export tables as the bronze rows that they land as. CSV has no null.
WITH records AS (
    SELECT 'source_a' AS source_system, export_seq,
        json_object('member_id', member_id, 'first_name', first_name, 'last_name', last_name,
            'date_of_birth', date_of_birth, 'ssn_last4', ssn_last4, 'zip', zip, 'plan_code', plan_code) AS payload
    FROM (SELECT export_seq, coalesce(COLUMNS(* EXCLUDE export_seq), '') FROM feed_a)
    UNION ALL
    SELECT 'source_b', export_seq,
        json_object('id', id, 'firstName', firstname, 'lastName', lastname,
            'dob', dob, 'ssnLast4', ssnlast4, 'zipCode', zipcode, 'plan', plan)
    FROM feed_b
    UNION ALL
    SELECT 'source_c', export_seq,
        json_object('memberIdentifier', memberidentifier, 'givenName', givenname, 'familyName', familyname,
            'birthDate', birthdate, 'taxIdLast4', taxidlast4, 'postal_code', postal_code, 'planName', planname)
    FROM (SELECT export_seq, coalesce(COLUMNS(* EXCLUDE export_seq), '') FROM feed_c)
)
SELECT row_number() OVER (ORDER BY source_system, export_seq) AS id, source_system,
    row_number() OVER (PARTITION BY source_system ORDER BY export_seq) AS source_row_number,
    payload::TEXT AS raw_payload, TIMESTAMP '2025-01-01 00:00:00' AS ingested_at
FROM records

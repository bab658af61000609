-- Bronze rows with their payload's keys and its seven fields as uncleansed text.
WITH objects AS (
    SELECT *,
        CASE WHEN json_valid(raw_payload) THEN if(json_type(raw_payload) = 'OBJECT', raw_payload, NULL) END AS body,
        CASE source_system
            WHEN 'source_a' THEN
                ['member_id', 'first_name', 'last_name', 'date_of_birth', 'ssn_last4', 'zip', 'plan_code']
            WHEN 'source_b' THEN
                ['id', 'firstName', 'lastName', 'dob', 'ssnLast4', 'zipCode', 'plan']
            WHEN 'source_c' THEN
                ['memberIdentifier', 'givenName', 'familyName', 'birthDate', 'taxIdLast4', 'postal_code', 'planName']
        END AS expected_keys
    FROM members_raw
), last_first AS (
    SELECT *, list_reverse(json_keys(body)) AS keys, list_reverse(json_extract_string(body, '$.*')) AS texts
    FROM objects
), picked AS (
    SELECT *, list_transform(expected_keys, lambda name: texts[list_position(keys, name)]) AS fields FROM last_first
)
SELECT * EXCLUDE (body, texts, fields), body IS NOT NULL AS is_object,
    fields[1] AS member_id, fields[2] AS given, fields[3] AS surname, fields[4] AS birth_date,
    fields[5] AS ssn, fields[6] AS zip, fields[7] AS plan
FROM picked

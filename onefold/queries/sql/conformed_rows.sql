-- Every bronze row cleansed, with the first reason that bars it from silver.
WITH shaped AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') THEN birth_date
            WHEN source_system <> 'source_c' AND regexp_full_match(birth_date, '\d\d/\d\d/\d{4}')
                THEN birth_date[7:10] || '-' || birth_date[1:2] || '-' || birth_date[4:5]
            WHEN source_system = 'source_b' AND regexp_full_match(birth_date, '\d{8}')
                THEN birth_date[1:4] || '-' || birth_date[5:6] || '-' || birth_date[7:8]
        END AS iso_date,
        if(source_system = 'source_c' AND regexp_full_match(birth_date, '-?\d+'), birth_date, NULL) AS epoch_text
    FROM ${payload_fields}
), dated AS (
    SELECT *,
        if(try_cast(epoch_text AS BIGINT) BETWEEN -62135596800 AND 253402300799,
            DATE '1970-01-01' + floor(try_cast(epoch_text AS BIGINT) / 86400)::INT, NULL) AS epoch_day
    FROM shaped
), cleansed AS (
    SELECT *,
        member_id AS source_member_id,
        trim(array_to_string(list_transform(
            regexp_extract_all(given, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+'), lambda run: upper(run[1]) || lower(run[2:])
        ), ''), ' ') AS first_name,
        trim(array_to_string(list_transform(
            regexp_extract_all(surname, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+'), lambda run: upper(run[1]) || lower(run[2:])
        ), ''), ' ') AS last_name,
        CASE
            WHEN iso_date >= '0001' THEN try_cast(iso_date AS DATE)
            WHEN epoch_text NOT LIKE '-%' THEN epoch_day
        END AS date_of_birth,
        nullif(trim(ssn, ' '), '') AS ssn_last4,
        CASE source_system
            WHEN 'source_a' THEN left(coalesce(zip, ''), 5)
            WHEN 'source_b' THEN left(zip, 5)
            ELSE lpad(zip, 5, '0')
        END AS zip_code,
        CASE
            WHEN source_system = 'source_b' AND plan = 'GOLD' THEN 'PPO_GOLD'
            WHEN source_system = 'source_b' AND plan = 'SILVER' THEN 'HMO_SILVER'
            WHEN source_system = 'source_b' AND plan = 'BRONZE' THEN 'EPO_BRONZE'
            WHEN source_system <> 'source_c' THEN plan
            WHEN regexp_matches(plan, '(?is)gold.*ppo') THEN 'PPO_GOLD'
            WHEN regexp_matches(plan, '(?is)silver.*hmo') THEN 'HMO_SILVER'
            WHEN regexp_matches(plan, '(?is)bronze.*epo') THEN 'EPO_BRONZE'
            WHEN regexp_matches(plan, '(?i)medicare') THEN 'MEDICARE_A'
            ELSE plan
        END AS plan_code,
        date_of_birth IS NULL AND birth_date IS NOT NULL
            AND (source_system = 'source_b' OR iso_date IS NOT NULL OR epoch_text NOT LIKE '-%') IS TRUE AS bad_date
    FROM dated
)
SELECT *,
    lower(last_name) || '|' || date_of_birth::TEXT || '|' || coalesce(ssn_last4, 'unknown') AS match_key,
    CASE
        WHEN expected_keys IS NULL THEN 'unknown_source'
        WHEN NOT is_object THEN 'bad_payload'
        WHEN epoch_text LIKE '-%' THEN 'negative_epoch'
        WHEN bad_date THEN 'bad_date'
        WHEN date_of_birth IS NULL THEN 'no_birth_date'
        WHEN coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' THEN 'blank_name'
        WHEN source_member_id IS NULL THEN 'missing_id'
        WHEN length(source_member_id) > 50 OR length(first_name) > 100 OR length(last_name) > 100
            OR length(ssn_last4) > 4 OR length(plan_code) > 20 THEN 'too_long'
    END AS reason
FROM cleansed

-- Silver rows as matching compares them.
SELECT id, nullif(match_key, '') AS match_key, date_of_birth,
    nullif(lower(trim(first_name, ' ')), '') AS first_name, nullif(lower(trim(last_name, ' ')), '') AS last_name,
    ssn_last4 IS NULL AS no_ssn, nullif(ssn_last4, '') AS ssn_last4, nullif(zip_code, '') AS zip_code
FROM members_staged

SELECT match_key, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    source_count, first_seen, last_seen
FROM ${ranked_rows}
WHERE place = 1

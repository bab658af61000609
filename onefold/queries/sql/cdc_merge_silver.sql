SELECT source_system, source_member_id, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    match_key, staged_at, action
FROM ${merged_silver}

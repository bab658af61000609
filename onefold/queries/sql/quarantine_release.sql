SELECT source_system, source_member_id, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    match_key, id AS bronze_id
FROM ${recover_pre1970_births} JOIN members_raw USING (id)
ANTI JOIN ${silver_incremental_load} USING (source_system, source_member_id)
QUALIFY row_number() OVER (PARTITION BY source_member_id ORDER BY source_row_number, id) = 1

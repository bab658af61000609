SELECT id, source_member_id, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code, bad_date
FROM ${conformed_rows}
WHERE source_system = 'source_a'

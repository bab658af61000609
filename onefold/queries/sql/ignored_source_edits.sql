WITH landed AS (
    SELECT *, [first_name, last_name, date_of_birth::TEXT, ssn_last4, zip_code, plan_code] AS texts
    FROM ${conformed_rows} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, source_member_id ORDER BY ingested_at DESC, id DESC) = 1
), stored AS (
    SELECT *, [first_name, last_name, date_of_birth::TEXT, ssn_last4, zip_code, plan_code] AS texts
    FROM members_staged
    QUALIFY row_number() OVER (PARTITION BY source_system, source_member_id ORDER BY staged_at DESC, id DESC) = 1
), compared AS (
    SELECT source_system, source_member_id,
        unnest(['first_name', 'last_name', 'date_of_birth', 'ssn_last4', 'zip_code', 'plan_code']) AS column_name,
        unnest(stored.texts) AS stored_value, unnest(landed.texts) AS landed_value,
        landed.id AS bronze_id, stored.id AS staged_id
    FROM landed JOIN stored USING (source_system, source_member_id)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM landed_value

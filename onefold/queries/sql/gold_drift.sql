WITH compared AS (
    SELECT match_key, golden_id,
        CASE WHEN golden_id IS NULL THEN 'missing' WHEN b.source_count IS NULL THEN 'obsolete' ELSE 'changed' END
            AS status,
        list_filter([
            if(a.first_name IS DISTINCT FROM b.first_name, 'first_name', NULL),
            if(a.last_name IS DISTINCT FROM b.last_name, 'last_name', NULL),
            if(a.date_of_birth IS DISTINCT FROM b.date_of_birth, 'date_of_birth', NULL),
            if(a.ssn_last4 IS DISTINCT FROM b.ssn_last4, 'ssn_last4', NULL),
            if(a.zip_code IS DISTINCT FROM b.zip_code, 'zip_code', NULL),
            if(a.plan_code IS DISTINCT FROM b.plan_code, 'plan_code', NULL),
            if(a.source_count IS DISTINCT FROM b.source_count, 'source_count', NULL)
        ], lambda name: name IS NOT NULL AND status = 'changed') AS changed_columns
    FROM members_golden a FULL JOIN ${golden_records} b USING (match_key)
)
SELECT * FROM compared WHERE status <> 'changed' OR changed_columns <> []

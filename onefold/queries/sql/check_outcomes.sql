-- The outcome of each of the 27 standing checks.
WITH checks (test_name, category, table_name) AS (VALUES
    ('bronze_no_duplicate_source_rows', 'uniqueness', 'members_raw'),
    ('silver_unique_source_identifiers', 'uniqueness', 'members_staged'),
    ('gold_match_key_unique', 'uniqueness', 'members_golden'),
    ('gold_golden_id_unique', 'uniqueness', 'members_golden'),
    ('gold_source_count_positive', 'uniqueness', 'members_golden'),
    ('lineage_no_orphan_golden_ids', 'uniqueness', 'member_sources'),
    ('lineage_no_duplicate_links', 'uniqueness', 'member_sources'),
    ('bronze_raw_payload_not_null', 'completeness', 'members_raw'),
    ('silver_first_name_populated', 'completeness', 'members_staged'),
    ('silver_last_name_populated', 'completeness', 'members_staged'),
    ('silver_dob_not_null', 'completeness', 'members_staged'),
    ('silver_match_key_not_null', 'completeness', 'members_staged'),
    ('gold_first_name_populated', 'completeness', 'members_golden'),
    ('gold_last_name_populated', 'completeness', 'members_golden'),
    ('gold_dob_not_null', 'completeness', 'members_golden'),
    ('every_gold_has_lineage', 'completeness', 'members_golden'),
    ('lineage_fk_valid', 'referential', 'member_sources'),
    ('every_silver_has_matching_gold', 'referential', 'members_staged'),
    ('plan_codes_in_known_set', 'referential', 'members_staged'),
    ('date_of_birth_reasonable', 'referential', 'members_staged'),
    ('silver_ssn_format', 'format', 'members_staged'),
    ('silver_zip_format', 'format', 'members_staged'),
    ('silver_first_name_no_whitespace', 'format', 'members_staged'),
    ('silver_last_name_no_whitespace', 'format', 'members_staged'),
    ('silver_last_name_title_cased', 'format', 'members_staged'),
    ('gold_ssn_format', 'format', 'members_golden'),
    ('gold_zip_format', 'format', 'members_golden')
), violations (test_name) AS (
    SELECT unnest(broken) FROM ${checked_rows}
    UNION ALL SELECT 'bronze_no_duplicate_source_rows' FROM members_raw
        GROUP BY source_system, source_row_number HAVING count(*) > 1
    UNION ALL SELECT 'silver_unique_source_identifiers' FROM members_staged
        GROUP BY source_system, source_member_id HAVING count(*) > 1
    UNION ALL SELECT 'gold_match_key_unique' FROM members_golden GROUP BY match_key HAVING count(*) > 1
    UNION ALL SELECT 'gold_golden_id_unique' FROM members_golden GROUP BY golden_id HAVING count(*) > 1
    UNION ALL SELECT 'lineage_no_duplicate_links' FROM member_sources
        GROUP BY golden_id, source_system, source_member_id HAVING count(*) > 1
    UNION ALL SELECT 'plan_codes_in_known_set' FROM ${unknown_plan_codes}
)
SELECT checks.*, count(violations.test_name) AS failed_row_count, failed_row_count = 0 AS passed
FROM checks LEFT JOIN violations ON violations.test_name = checks.test_name
GROUP BY checks.test_name, category, table_name

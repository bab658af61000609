-- Every row of the four layers with the row-counting checks that it breaks.
WITH flagged AS (
    SELECT 'members_raw' AS table_name, id AS row_id, [
        if(raw_payload IS NULL, 'bronze_raw_payload_not_null', NULL)
    ] AS names FROM members_raw
    UNION ALL
    SELECT 'members_staged' AS table_name, id AS row_id, [
        if(coalesce(first_name, '') = '', 'silver_first_name_populated', NULL),
        if(coalesce(last_name, '') = '', 'silver_last_name_populated', NULL),
        if(coalesce(match_key, '') = '', 'silver_match_key_not_null', NULL),
        if(date_of_birth IS NULL, 'silver_dob_not_null', NULL),
        if(match_key IS NULL OR match_key NOT IN (SELECT match_key FROM members_golden),
            'every_silver_has_matching_gold', NULL),
        if(date_of_birth NOT BETWEEN DATE '1900-01-01' AND DATE '2025-01-01', 'date_of_birth_reasonable', NULL),
        if(NOT regexp_full_match(ssn_last4, '[0-9]{4}'), 'silver_ssn_format', NULL),
        if(NOT regexp_full_match(zip_code, '[0-9]{5}'), 'silver_zip_format', NULL),
        if(first_name LIKE ' %' OR first_name LIKE '% ', 'silver_first_name_no_whitespace', NULL),
        if(last_name LIKE ' %' OR last_name LIKE '% ', 'silver_last_name_no_whitespace', NULL),
        if(last_name IN (upper(last_name), lower(last_name)), 'silver_last_name_title_cased', NULL)
    ] AS names FROM members_staged
    UNION ALL
    SELECT 'members_golden' AS table_name, golden_id AS row_id, [
        if(source_count < 1, 'gold_source_count_positive', NULL),
        if(coalesce(first_name, '') = '', 'gold_first_name_populated', NULL),
        if(coalesce(last_name, '') = '', 'gold_last_name_populated', NULL),
        if(date_of_birth IS NULL, 'gold_dob_not_null', NULL),
        if(golden_id NOT IN (SELECT golden_id FROM member_sources), 'every_gold_has_lineage', NULL),
        if(NOT regexp_full_match(ssn_last4, '[0-9]{4}'), 'gold_ssn_format', NULL),
        if(NOT regexp_full_match(zip_code, '[0-9]{5}'), 'gold_zip_format', NULL)
    ] AS names FROM members_golden
    UNION ALL
    SELECT 'member_sources' AS table_name, golden_id AS row_id, [
        if(golden_id NOT IN (SELECT golden_id FROM members_golden), 'lineage_no_orphan_golden_ids', NULL),
        if(golden_id NOT IN (SELECT golden_id FROM members_golden), 'lineage_fk_valid', NULL)
    ] AS names FROM member_sources
)
SELECT table_name, row_id, list_filter(names, lambda name: name IS NOT NULL) AS broken FROM flagged

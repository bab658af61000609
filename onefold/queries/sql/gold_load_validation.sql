WITH gold AS (
    SELECT *,
        count(stored_golden_id) OVER (PARTITION BY stored_golden_id) AS same_id,
        count(*) OVER (PARTITION BY match_key) AS same_key
    FROM ${gold_upsert}
), links AS (
    SELECT DISTINCT coalesce(stored_golden_id::TEXT, 'new ' || match_key) AS record, source_system, source_member_id
    FROM members_staged JOIN gold USING (match_key)
), found AS (
    SELECT 'members_golden' AS table_name, unnest([
        if(first_name IS NULL, 'first_name_null', NULL),
        if(last_name IS NULL, 'last_name_null', NULL),
        if(date_of_birth IS NULL, 'date_of_birth_null', NULL),
        if(length(match_key) > 200, 'match_key_too_long', NULL),
        if(length(first_name) > 100, 'first_name_too_long', NULL),
        if(length(last_name) > 100, 'last_name_too_long', NULL),
        if(length(ssn_last4) > 4, 'ssn_last4_too_long', NULL),
        if(length(zip_code) > 10, 'zip_code_too_long', NULL),
        if(length(plan_code) > 20, 'plan_code_too_long', NULL),
        if(same_id > 1, 'golden_id_repeated', NULL),
        if(same_key > 1, 'match_key_repeated', NULL),
        if(source_count < 1, 'source_count_below_one', NULL)
    ]) AS violation, match_key, stored_golden_id
    FROM gold
    UNION ALL BY NAME
    SELECT 'member_sources' AS table_name, unnest([
        if(length(source_system) > 20, 'source_system_too_long', NULL),
        if(length(source_member_id) > 50, 'source_member_id_too_long', NULL)
    ]) AS violation, source_system, source_member_id
    FROM links
)
SELECT * FROM found WHERE violation IS NOT NULL

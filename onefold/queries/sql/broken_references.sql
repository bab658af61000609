WITH silver AS (
    SELECT id AS staged_id, NULL::BIGINT AS golden_id, match_key, source_system, source_member_id FROM members_staged
),
gold AS (SELECT golden_id, match_key FROM members_golden),
links AS (SELECT golden_id, source_system, source_member_id FROM member_sources)
SELECT 'silver_without_gold' AS problem, * FROM silver ANTI JOIN gold USING (match_key)
UNION ALL BY NAME
SELECT 'silver_without_link' AS problem, * FROM silver ANTI JOIN links USING (source_system, source_member_id)
UNION ALL BY NAME
SELECT 'gold_without_link' AS problem, * FROM gold ANTI JOIN links USING (golden_id)
UNION ALL BY NAME
SELECT 'gold_without_silver' AS problem, * FROM gold ANTI JOIN silver USING (match_key)
UNION ALL BY NAME
SELECT 'link_without_gold' AS problem, * FROM links ANTI JOIN gold USING (golden_id)
UNION ALL BY NAME
SELECT 'link_without_silver' AS problem, * FROM links ANTI JOIN silver USING (source_system, source_member_id)

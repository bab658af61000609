WITH keys AS (
    SELECT 'bronze_position' AS key_name, source_system, source_row_number FROM members_raw
    UNION ALL BY NAME SELECT 'silver_identifier' AS key_name, source_system, source_member_id FROM members_staged
    UNION ALL BY NAME SELECT 'gold_match_key' AS key_name, match_key FROM members_golden
    UNION ALL BY NAME SELECT 'gold_id' AS key_name, golden_id FROM members_golden
    UNION ALL BY NAME SELECT 'lineage_link' AS key_name, golden_id, source_system, source_member_id FROM member_sources
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1

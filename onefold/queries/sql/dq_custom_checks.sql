WITH counted (test_name, expected_failing, failed_row_count) AS (
    SELECT 'gold_seen_in_order', 0::BIGINT, count(*) FROM members_golden WHERE first_seen > last_seen
    UNION ALL
    SELECT 'identifier_has_one_golden_id', 0, count(*)
    FROM (SELECT 1 FROM member_sources GROUP BY source_system, source_member_id HAVING count(DISTINCT golden_id) > 1)
    UNION ALL
    SELECT 'silver_extra_sources', 2, count(DISTINCT source_system)
    FROM members_staged WHERE source_system NOT IN ('source_a', 'source_b', 'source_c')
    UNION ALL
    SELECT 'bronze_position_below_one', 1, count(*) FROM members_raw WHERE source_row_number < 1
)
SELECT *, failed_row_count = expected_failing AS passed, least(failed_row_count, 5)::INT AS sample_size FROM counted

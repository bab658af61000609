WITH figures AS (
    SELECT
        (SELECT count(*) FROM members_raw) AS bronze_rows,
        (SELECT count(*) FROM members_staged) AS silver_rows,
        (SELECT count(*) FROM members_golden) AS gold_rows,
        (SELECT count(*) FROM member_sources) AS lineage_rows,
        (SELECT count(DISTINCT match_key) FROM members_staged) AS silver_keys,
        (SELECT coalesce(sum(source_count), 0)::BIGINT FROM members_golden) AS source_count_sum,
        (SELECT count(*) FROM members_golden gold WHERE source_count <> (
            SELECT count(DISTINCT (source_system, source_member_id)) FROM member_sources link
            WHERE link.golden_id = gold.golden_id
        )) AS miscounted_gold_rows
)
SELECT *, silver_keys = gold_rows AS keys_match,
    silver_rows = lineage_rows AND lineage_rows = source_count_sum AS links_match,
    floor(100 * bronze_rows / nullif(gold_rows, 0) + 0.5) / 100 AS reduction_ratio
FROM figures

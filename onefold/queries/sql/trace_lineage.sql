WITH links AS (
    SELECT DISTINCT golden_id, match_key, source_system, source_member_id
    FROM members_golden JOIN member_sources USING (golden_id)
), staged AS (
    SELECT source_system, source_member_id, list(id ORDER BY id) AS ids, list(match_key) AS keys
    FROM members_staged GROUP BY ALL
), landed AS (
    SELECT source_system, member_id AS source_member_id, list(id ORDER BY id) AS ids
    FROM ${payload_fields} GROUP BY ALL
)
SELECT links.*, coalesce(staged.ids, []) AS staged_ids, coalesce(landed.ids, []) AS bronze_ids,
    list_contains(staged.keys, match_key) IS TRUE AS key_still_matches
FROM links
LEFT JOIN staged USING (source_system, source_member_id)
LEFT JOIN landed USING (source_system, source_member_id)

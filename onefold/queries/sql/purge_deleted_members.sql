WITH purged AS (SELECT source_system, source_member_id FROM ${latest_changes} WHERE change_type = 'delete'),
lost_rows AS (SELECT * FROM members_staged SEMI JOIN purged USING (source_system, source_member_id)),
lost_links AS (SELECT * FROM member_sources SEMI JOIN purged USING (source_system, source_member_id)),
remaining AS (SELECT * FROM members_staged ANTI JOIN purged USING (source_system, source_member_id)),
winners AS (WITH members_staged AS (SELECT * FROM remaining) SELECT * FROM ${ranked_rows} WHERE place = 1),
gold AS (
    SELECT golden_id, winners.id AS winner_id, winners.source_count,
        (golden_id IN (SELECT golden_id FROM lost_links) OR match_key IN (SELECT match_key FROM lost_rows)) IS TRUE
            AS affected
    FROM members_golden LEFT JOIN winners USING (match_key)
),
gone AS (SELECT golden_id FROM gold GROUP BY ALL HAVING bool_and(affected AND winner_id IS NULL)),
touched (table_name, row_id, winner_id, source_count) AS (
    SELECT 'members_golden', golden_id, winner_id, source_count FROM gold WHERE affected
    UNION ALL
    SELECT 'members_raw', id, NULL, NULL
    FROM ${payload_fields} landed
    SEMI JOIN purged ON purged.source_system = landed.source_system AND source_member_id = member_id
    UNION ALL
    SELECT 'members_staged', id, NULL, NULL FROM lost_rows
    UNION ALL
    SELECT 'member_sources', golden_id, NULL, NULL FROM lost_links
    UNION ALL
    SELECT 'member_sources', golden_id, NULL, NULL
    FROM member_sources SEMI JOIN gone USING (golden_id) ANTI JOIN purged USING (source_system, source_member_id)
)
SELECT table_name, row_id, if(winner_id IS NULL, 'removed', 'rebuilt') AS action, winner_id, source_count FROM touched

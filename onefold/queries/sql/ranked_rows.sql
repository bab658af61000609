-- Keyed silver rows with their place in the order of trust.
SELECT *,
    row_number() OVER (
        PARTITION BY match_key
        ORDER BY coalesce(list_position(['source_a', 'source_c', 'source_b'], source_system), 4),
            staged_at DESC, source_system, source_member_id, id
    ) AS place,
    count(*) OVER same_key AS source_count,
    min(staged_at) OVER same_key AS first_seen,
    max(staged_at) OVER same_key AS last_seen
FROM members_staged
WHERE match_key IS NOT NULL
WINDOW same_key AS (PARTITION BY match_key)

WITH merged AS ${merged_silver},
earlier AS (SELECT * EXCLUDE (first_seen, last_seen) FROM ${golden_records}),
later AS (WITH members_staged AS (FROM merged) SELECT * EXCLUDE (first_seen, last_seen) FROM ${golden_records})
SELECT match_key,
    CASE WHEN earlier.source_count IS NULL THEN 'insert' WHEN later.source_count IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    later.* EXCLUDE (match_key, source_count),
    coalesce(earlier.source_count, 0) AS old_source_count, coalesce(later.source_count, 0) AS source_count
FROM earlier FULL JOIN later USING (match_key)
WHERE earlier IS DISTINCT FROM later

WITH silver AS (SELECT stored_id AS id, * EXCLUDE (stored_id) FROM ${silver_incremental_load}),
gold AS (
    SELECT *, coalesce(stored_golden_id::TEXT, 'new ' || match_key) AS record
    FROM (WITH members_staged AS (FROM silver) FROM ${gold_upsert})
),
links AS (SELECT DISTINCT record, source_system, source_member_id FROM silver JOIN gold USING (match_key))
SELECT * EXCLUDE (action, record), (SELECT count(*) FROM links WHERE links.record = gold.record) AS link_count
FROM gold

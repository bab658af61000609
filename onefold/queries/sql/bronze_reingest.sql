WITH landed AS (
    SELECT * FROM members_raw
    UNION ALL BY NAME
    SELECT * EXCLUDE (id) FROM ${exported_records} ANTI JOIN members_raw USING (source_system, source_row_number)
)
SELECT id AS stored_id, source_system, source_row_number, member_id, ingested_at
FROM (WITH members_raw AS (FROM landed) FROM ${payload_fields})

WITH old_marks AS (SELECT source_system, max(staged_at) AS old_watermark FROM members_staged GROUP BY ALL),
batch AS (
    SELECT * FROM members_raw LEFT JOIN old_marks USING (source_system)
    WHERE old_watermark IS NULL OR ingested_at > old_watermark
),
marks AS (SELECT source_system, old_watermark, max(ingested_at) AS new_watermark FROM batch GROUP BY ALL),
staged AS (WITH members_raw AS (FROM batch) FROM ${silver_transform})
SELECT * FROM staged ANTI JOIN members_staged USING (source_system, source_member_id) JOIN marks USING (source_system)

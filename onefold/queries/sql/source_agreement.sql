WITH voices AS (
    SELECT * FROM members_staged WHERE match_key <> ''
    QUALIFY row_number() OVER (PARTITION BY match_key, source_system ORDER BY staged_at DESC, source_member_id, id) = 1
), cells AS (
    SELECT match_key, source_system, unnest(['first_name', 'zip_code', 'plan_code']) AS column_name,
        unnest([first_name, zip_code, plan_code]) AS text
    FROM voices
)
SELECT a.source_system AS left_source, b.source_system AS right_source, column_name, count(*) AS shared_members,
    count(*) FILTER (a.text <> '' AND b.text <> '') AS compared,
    count(*) FILTER (a.text <> '' AND a.text = b.text) AS agreeing,
    agreeing / nullif(compared, 0) AS agreement_rate
FROM cells a JOIN cells b USING (match_key, column_name)
WHERE a.source_system < b.source_system
GROUP BY left_source, right_source, column_name

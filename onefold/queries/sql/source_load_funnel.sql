WITH landings AS (
    SELECT source_system, ingested_at::DATE AS landed_on, reason IS NULL AS valid,
        row_number() OVER (PARTITION BY source_system, source_member_id, reason ORDER BY source_row_number, id)
            AS place,
        (source_system, source_member_id) IN (SELECT (source_system, source_member_id) FROM members_staged) AS staged
    FROM ${conformed_rows}
)
SELECT source_system, landed_on, count(*) AS landed,
    count(*) FILTER (NOT valid) AS rejected,
    count(*) FILTER (valid AND place > 1) AS repeated,
    count(*) FILTER (valid AND place = 1 AND staged) AS already_staged,
    count(*) FILTER (valid AND place = 1 AND NOT staged) AS added
FROM landings
GROUP BY ALL

WITH arrays AS (
    SELECT file_id, source_system, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM feed_files
    WHERE source_system = 'source_b'
), members_raw AS (
    SELECT file_id, source_system,
        generate_subscripts(elements, 1) AS record_no, coalesce(unnest(elements)::TEXT, 'null') AS raw_payload
    FROM arrays
)
SELECT file_id, record_no, list_sort(list_distinct(coalesce(keys, []))) AS payload_keys,
    member_id, given AS first_name, surname AS last_name, birth_date, ssn, zip, plan
FROM ${payload_fields}

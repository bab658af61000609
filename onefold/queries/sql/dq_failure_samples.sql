WITH violations AS (
    SELECT row_id AS id, unnest(broken) AS test_name FROM ${checked_rows} WHERE table_name = 'members_staged'
), sampled AS (
    SELECT test_name, source_system, count(*) AS failed_row_count,
        list(id ORDER BY staged_at DESC, id)[:5] AS sample_ids
    FROM violations JOIN members_staged USING (id)
    GROUP BY ALL
)
SELECT *, '[{"id":' || array_to_string(sample_ids, '},{"id":') || '}]' AS failure_sample FROM sampled

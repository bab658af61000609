WITH latest AS (
    SELECT * FROM dq_results
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, test_name ORDER BY ran_at DESC, id DESC) = 1
)
SELECT schema_name, table_name, count(*) AS checks,
    coalesce(list(test_name ORDER BY test_name) FILTER (NOT passed), []) AS failing_checks,
    sum(if(passed, 0, failed_row_count))::BIGINT AS failing_rows,
    max(ran_at) AS last_ran_at, bool_and(passed) AS can_publish
FROM latest
GROUP BY ALL

SELECT *,
    CASE table_name WHEN 'members_raw' THEN 'bronze' WHEN 'members_staged' THEN 'silver' ELSE 'gold' END AS schema_name,
    least(failed_row_count, 5)::INT AS sample_size,
    TIMESTAMP '2025-01-01 00:00:00' AS ran_at,
    1 + (SELECT count(*) FROM dq_results logged WHERE logged.test_name = outcome.test_name) AS logged_runs
FROM ${check_outcomes} outcome

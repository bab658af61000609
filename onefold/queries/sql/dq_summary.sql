SELECT category, count(*) AS total_runs, count(*) FILTER (passed) AS passed,
    sum(failed_row_count)::BIGINT AS total_failing_rows
FROM dq_results
GROUP BY ALL
ORDER BY ALL

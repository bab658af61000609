WITH days AS (
    SELECT test_name, ran_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (NOT passed) AS failed_runs,
        sum(failed_row_count)::BIGINT AS failing_rows
    FROM dq_results
    GROUP BY ALL
)
SELECT *,
    (SELECT sum(runs - failed_runs) / sum(runs) FROM days past
     WHERE past.test_name = days.test_name AND past.run_date BETWEEN days.run_date - 6 AND days.run_date)
        AS pass_rate_7d,
    failing_rows - lag(failing_rows) OVER (PARTITION BY test_name ORDER BY run_date) AS failing_rows_change
FROM days

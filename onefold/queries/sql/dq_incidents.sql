WITH runs AS (
    SELECT *, lead(ran_at) OVER in_order AS next_ran_at,
        row_number() OVER in_order AS place,
        row_number() OVER (PARTITION BY test_name, passed ORDER BY ran_at, id) AS place_among_alike
    FROM dq_results
    WINDOW in_order AS (PARTITION BY test_name ORDER BY ran_at, id)
)
SELECT test_name, arg_min(id, place) AS first_id, min(ran_at) AS started_at,
    last(next_ran_at ORDER BY place) AS resolved_at, count(*) AS failed_runs, max(failed_row_count) AS peak_failing_rows
FROM runs
WHERE NOT passed
GROUP BY test_name, place - place_among_alike

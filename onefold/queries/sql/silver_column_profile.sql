WITH cells AS (
    SELECT source_system,
        unnest(['first_name', 'last_name', 'date_of_birth', 'ssn_last4', 'zip_code', 'plan_code']) AS column_name,
        unnest([first_name, last_name, date_of_birth::TEXT, ssn_last4, zip_code, plan_code]) AS text
    FROM members_staged
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY source_system, column_name, text) AS frequency FROM cells
)
SELECT source_system, column_name, count(*) AS row_count, count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count,
    max(length(text))::INT AS max_length, first(text ORDER BY frequency DESC, text) AS top_value,
    max(frequency) AS top_count
FROM counted
GROUP BY ALL

SELECT table_name, row_id, list_sort(list_distinct(flatten(list(broken)))) AS failed_checks, count(*) AS violating_rows
FROM ${checked_rows}
WHERE broken <> []
GROUP BY ALL

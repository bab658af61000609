SELECT source_system, is_object,
    list_sort(list_filter(expected_keys, lambda name: NOT list_contains(coalesce(keys, []), name))) AS missing_keys,
    list_sort(list_distinct(list_filter(coalesce(keys, []), lambda name: name NOT IN expected_keys))) AS extra_keys,
    count(*) AS row_count, min(ingested_at) AS first_ingested_at, min(id) AS example_id
FROM ${payload_fields}
WHERE expected_keys IS NOT NULL
GROUP BY ALL

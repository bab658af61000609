WITH fields AS (
    SELECT source_system, unnest(['birth_date', 'ssn', 'zip']) AS field_name, unnest([birth_date, ssn, zip]) AS text
    FROM ${payload_fields}
    WHERE expected_keys IS NOT NULL
), shapes AS (
    SELECT source_system, field_name,
        coalesce(regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '\pL', 'A', 'g'), '(null)') AS shape,
        count(*) AS row_count
    FROM fields
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY source_system, field_name) AS share FROM shapes

WITH names AS (SELECT DISTINCT match_key, first_name FROM ${folded_rows} WHERE NOT no_ssn),
text_pairs AS (
    SELECT a.first_name AS text_a, b.first_name AS text_b, count(*) AS member_count
    FROM names a JOIN names b USING (match_key)
    WHERE a.first_name < b.first_name
    GROUP BY ALL
)
SELECT text_a AS left_name, text_b AS right_name, member_count,
    CASE
        WHEN text_a = text_b[1] || '.' OR text_b = text_a[1] || '.' THEN 'initial'
        WHEN distance = 1 THEN 'typo'
        ELSE 'other'
    END AS kind
FROM ${measured_pairs}

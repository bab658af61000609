WITH spellings AS (SELECT date_of_birth, ssn_last4, last_name, count(*) AS row_count FROM ${folded_rows} GROUP BY ALL),
text_pairs AS (
    SELECT date_of_birth, ssn_last4, a.last_name AS text_a, b.last_name AS text_b,
        a.row_count AS left_rows, b.row_count AS right_rows
    FROM spellings a JOIN spellings b USING (date_of_birth, ssn_last4)
    WHERE a.last_name < b.last_name
)
SELECT date_of_birth, ssn_last4, text_a AS left_surname, text_b AS right_surname, distance, left_rows, right_rows
FROM ${measured_pairs}
WHERE distance <= 2

WITH people AS (
    SELECT *, first_name || ' ' || last_name AS name FROM ${folded_rows}
    WHERE name IS NOT NULL AND date_of_birth IS NOT NULL
), text_pairs AS (
    SELECT a.id, b.match_key, a.name AS text_a, b.name AS text_b
    FROM people a JOIN people b USING (date_of_birth)
    WHERE a.no_ssn AND NOT b.no_ssn AND b.match_key IS NOT NULL
        AND (a.last_name = b.last_name OR a.zip_code = b.zip_code)
), near AS (
    SELECT * FROM ${measured_pairs} WHERE distance <= 2
)
SELECT id, first(near.match_key ORDER BY distance, near.match_key) AS matched_key, min(distance) AS distance,
    count(DISTINCT near.match_key) AS candidate_keys
FROM people LEFT JOIN near USING (id)
WHERE no_ssn
GROUP BY id

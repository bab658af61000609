WITH people AS ${folded_rows},
profiles AS (SELECT * EXCLUDE (id, match_key), min(id) AS id FROM people GROUP BY ALL),
text_pairs AS (
    SELECT one.id AS a, other.id AS b, one.last_name AS text_a, other.last_name AS text_b
    FROM profiles one JOIN profiles other USING (date_of_birth)
    WHERE one.ssn_last4 = other.ssn_last4
        OR ((one.no_ssn OR other.no_ssn) AND one.first_name = other.first_name AND one.zip_code = other.zip_code)
),
near AS (SELECT a, b FROM ${measured_pairs} WHERE distance <= 2),
copies AS (
    SELECT id AS a, min(id) OVER (PARTITION BY first_name, last_name, date_of_birth, no_ssn, ssn_last4, zip_code) AS b
    FROM people
),
edges AS (
    SELECT a, b FROM near
    UNION ALL SELECT a, b FROM copies WHERE b IN (SELECT a FROM near)
    UNION ALL SELECT id, if(match_key IS NULL, id, min(id) OVER (PARTITION BY match_key)) FROM people
)
SELECT cluster_id, id AS winner_id, first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
    count(*) OVER same_cluster AS source_count, count(DISTINCT nullif(match_key, '')) OVER same_cluster AS key_count
FROM members_staged JOIN ${lowest_reachable} USING (id)
WINDOW same_cluster AS (PARTITION BY cluster_id)
QUALIFY row_number() OVER (
    PARTITION BY cluster_id
    ORDER BY coalesce(list_position(['source_a', 'source_c', 'source_b'], source_system), 4),
        staged_at DESC, source_system, source_member_id, id
) = 1

WITH strangers AS (SELECT * FROM members_staged ANTI JOIN members_golden USING (match_key)),
text_pairs AS (
    SELECT id, golden_id,
        lower(nullif(trim(a.first_name, ' '), '') || ' ' || nullif(trim(a.last_name, ' '), '')) AS text_a,
        lower(nullif(trim(b.first_name, ' '), '') || ' ' || nullif(trim(b.last_name, ' '), '')) AS text_b,
        greatest(length(text_a), length(text_b)) AS longer
    FROM strangers a JOIN members_golden b USING (date_of_birth)
    WHERE (a.ssn_last4 <> b.ssn_last4) IS NOT TRUE AND text_a IS NOT NULL AND text_b IS NOT NULL
), scored AS (
    SELECT id, golden_id, max(1 - distance / longer) AS similarity
    FROM ${measured_pairs} WHERE 4 * distance <= longer GROUP BY ALL
)
SELECT id, golden_id,
    row_number() OVER (PARTITION BY id ORDER BY similarity DESC, golden_id)::INT AS match_rank, similarity
FROM scored
QUALIFY match_rank <= 3

WITH counted AS (
    SELECT *, count(DISTINCT source_member_id) OVER (PARTITION BY match_key, source_system) AS ids
    FROM members_staged WHERE match_key <> ''
)
SELECT match_key, count(*) AS row_count, max(ids) AS max_ids_per_source,
    count(DISTINCT nullif(left(lower(trim(first_name, ' ')), 1), '')) AS initial_count,
    bool_and(ssn_last4 IS NULL) AS no_ssn
FROM counted
GROUP BY match_key
HAVING max_ids_per_source > 1 OR initial_count > 1

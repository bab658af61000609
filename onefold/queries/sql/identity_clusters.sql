WITH people AS ${folded_rows},
agreements AS (
    SELECT id, unnest([
        ['self', id::TEXT],
        ['key', match_key],
        ['no surname', first_name, date_of_birth::TEXT, ssn_last4],
        ['no ssn', first_name, last_name, date_of_birth::TEXT, zip_code],
        ['no birth date', first_name, last_name, ssn_last4, zip_code]
    ]) AS shared
    FROM people
),
edges AS (
    SELECT id AS a, min(id) OVER (PARTITION BY shared) AS b FROM agreements WHERE list_count(shared) = len(shared)
)
SELECT id, cluster_id, count(*) OVER same_cluster AS cluster_size,
    count(DISTINCT match_key) OVER same_cluster AS key_count
FROM people JOIN ${lowest_reachable} USING (id)
WINDOW same_cluster AS (PARTITION BY cluster_id)

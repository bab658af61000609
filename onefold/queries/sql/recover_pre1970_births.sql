WITH recovered AS (
    SELECT id, source_member_id, first_name, last_name, epoch_day AS date_of_birth, ssn_last4, zip_code, plan_code
    FROM ${conformed_rows}
    WHERE reason = 'negative_epoch' AND epoch_day IS NOT NULL AND length(source_member_id) <= 50
        AND length(first_name) BETWEEN 1 AND 100 AND length(last_name) BETWEEN 1 AND 100
        AND coalesce(length(ssn_last4), 0) <= 4 AND coalesce(length(plan_code), 0) <= 20
), keyed AS (
    SELECT *, lower(last_name) || '|' || date_of_birth::TEXT || '|' || coalesce(ssn_last4, 'unknown') AS match_key
    FROM recovered
)
SELECT *, (SELECT min(golden_id) FROM members_golden gold WHERE gold.match_key = keyed.match_key) AS golden_id
FROM keyed

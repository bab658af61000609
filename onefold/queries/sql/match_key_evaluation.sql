WITH people AS ${folded_rows},
answers AS (
    SELECT is_match, unnest(['match_key', 'surname_dob', 'name_dob', 'dob_ssn']) AS rule_name,
        unnest([
            a.match_key = b.match_key,
            a.last_name = b.last_name AND a.date_of_birth = b.date_of_birth,
            a.first_name = b.first_name AND a.last_name = b.last_name AND a.date_of_birth = b.date_of_birth,
            a.date_of_birth = b.date_of_birth AND a.ssn_last4 = b.ssn_last4
        ]) IS TRUE AS says_match
    FROM ${pair_verdicts} JOIN people a ON a.id = low_id JOIN people b ON b.id = high_id
)
SELECT rule_name,
    count(*) FILTER (says_match AND is_match) AS true_positives,
    count(*) FILTER (says_match AND NOT is_match) AS false_positives,
    count(*) FILTER (NOT says_match AND is_match) AS false_negatives,
    count(*) FILTER (NOT says_match AND NOT is_match) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM (SELECT unnest(['match_key', 'surname_dob', 'name_dob', 'dob_ssn']) AS rule_name)
LEFT JOIN answers USING (rule_name)
GROUP BY rule_name

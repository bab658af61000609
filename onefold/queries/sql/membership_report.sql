WITH members AS (
    SELECT source_count, ssn_last4,
        if(plan_code <> '', plan_code, '(none)') AS own_plan,
        if(regexp_full_match(zip_code, '[0-9]{5}'), zip_code[:3], '(none)') AS own_zip3,
        if(date_of_birth BETWEEN DATE '1900-01-01' AND DATE '2025-01-01', left(date_of_birth::TEXT, 3) || '0', '(none)')
            AS own_decade,
        unnest([0, 1, 2, 3]) AS depth
    FROM members_golden
)
SELECT depth, if(depth >= 1, own_plan, '(all)') AS plan, if(depth >= 2, own_zip3, '(all)') AS zip3,
    if(depth = 3, own_decade, '(all)') AS birth_decade, count(*) AS member_count,
    count(*) FILTER (source_count > 1) AS confirmed_count, count(*) FILTER (ssn_last4 IS NULL) AS no_ssn_count
FROM members
GROUP BY ALL

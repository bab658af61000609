SELECT match_key, min(golden_id) AS golden_id, false AS is_new FROM members_golden GROUP BY match_key
UNION ALL
SELECT match_key,
    row_number() OVER (ORDER BY match_key) + (SELECT coalesce(max(golden_id), 0) FROM members_golden), true
FROM (SELECT DISTINCT match_key FROM members_staged WHERE match_key IS NOT NULL)
ANTI JOIN members_golden USING (match_key)

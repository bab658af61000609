SELECT least(left_id, right_id) AS low_id, greatest(left_id, right_id) AS high_id, review_id, is_match
FROM match_reviews
WHERE left_id <> right_id AND is_match IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY low_id, high_id ORDER BY reviewed_at DESC, review_id DESC) = 1

SELECT golden_id,
    min(source_member_id) FILTER (source_system = 'source_a') AS source_a_id,
    min(source_member_id) FILTER (source_system = 'source_b') AS source_b_id,
    min(source_member_id) FILTER (source_system = 'source_c') AS source_c_id,
    count(*) FILTER (source_system = 'source_a') AS source_a_links,
    count(*) FILTER (source_system = 'source_b') AS source_b_links,
    count(*) FILTER (source_system = 'source_c') AS source_c_links,
    count(*) FILTER (source_system NOT IN ('source_a', 'source_b', 'source_c')) AS other_links
FROM (SELECT DISTINCT golden_id FROM members_golden)
LEFT JOIN (SELECT DISTINCT golden_id, source_system, source_member_id FROM member_sources) USING (golden_id)
GROUP BY golden_id

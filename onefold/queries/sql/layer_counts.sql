SELECT 'bronze' AS layer, '(all)' AS source_system, count(*) AS row_count FROM members_raw
UNION ALL SELECT 'silver', '(all)', count(*) FROM members_staged
UNION ALL SELECT 'gold', '(all)', count(*) FROM members_golden
UNION ALL SELECT 'lineage', '(all)', count(*) FROM member_sources
UNION ALL SELECT 'bronze', source_system, count(*) FROM members_raw GROUP BY source_system
UNION ALL SELECT 'silver', source_system, count(*) FROM members_staged GROUP BY source_system
UNION ALL SELECT 'lineage', source_system, count(*) FROM member_sources GROUP BY source_system

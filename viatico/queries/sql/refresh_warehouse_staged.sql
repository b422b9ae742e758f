SELECT * FROM (${stage_counts})
UNION ALL
SELECT 'warehouse', count(*) FROM (${refresh_warehouse})

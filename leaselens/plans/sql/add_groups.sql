SELECT 'stored' AS origin, uid AS origin_id, * FROM device_groups
UNION ALL
SELECT 'added', seq, (SELECT greatest(max(uid), 0) FROM device_groups) + row_number() OVER (ORDER BY seq),
       group_name, description
FROM group_changes
WHERE action = 'add_group' AND length(group_name) BETWEEN 1 AND 50

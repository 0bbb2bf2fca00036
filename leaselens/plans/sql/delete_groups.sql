WITH gone AS (
    SELECT uid FROM device_groups t JOIN group_changes f USING (uid)
    WHERE action = 'delete_group' AND lower(rtrim(f.group_name, ' ')) = lower(rtrim(t.group_name, ' '))
)
SELECT 'device_groups' AS table_name, uid FROM device_groups WHERE uid NOT IN (FROM gone)
UNION ALL
SELECT 'memberships', uid FROM memberships WHERE (group_uid IN (FROM gone) AND device_uid <> 0) IS NOT TRUE

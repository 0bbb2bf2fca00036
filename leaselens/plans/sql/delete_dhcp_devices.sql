WITH gone AS (
    SELECT uid FROM devices t JOIN device_changes f USING (uid)
    WHERE action = 'delete_dhcp' AND lower(rtrim(f.hostname, ' ')) = lower(rtrim(t.hostname, ' '))
)
SELECT 'devices' AS table_name, uid FROM devices WHERE uid NOT IN (FROM gone)
UNION ALL
SELECT 'memberships', uid FROM memberships WHERE (device_uid IN (FROM gone) AND group_uid <> 0) IS NOT TRUE

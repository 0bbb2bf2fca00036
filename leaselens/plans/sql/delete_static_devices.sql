WITH gone AS (
    SELECT uid FROM devices t JOIN $device_forms f USING (uid)
    WHERE action = 'delete_static' AND f.ip_num = t.ip_num
      AND lower(rtrim(f.display_name, ' ')) = lower(rtrim(t.display_name, ' '))
)
SELECT 'devices' AS table_name, uid FROM devices WHERE uid NOT IN (FROM gone)
UNION ALL
SELECT 'memberships', uid FROM memberships WHERE (device_uid IN (FROM gone)) IS NOT TRUE

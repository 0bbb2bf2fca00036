SELECT 'devices' AS table_name, uid FROM $purge_devices
UNION ALL
SELECT 'memberships', uid FROM $purge_memberships

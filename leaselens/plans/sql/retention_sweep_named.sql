SELECT 'devices' AS table_name, uid FROM $device_facts WHERE NOT expired
UNION ALL
SELECT 'memberships', uid FROM $purge_memberships

WITH sizes AS (
    SELECT 'devices' AS table_name, count(*) AS row_count, max(uid) AS max_uid FROM devices
    UNION ALL SELECT 'device_groups', count(*), max(uid) FROM device_groups
    UNION ALL SELECT 'memberships', count(*), max(uid) FROM memberships
    UNION ALL SELECT 'firewall_status', count(*), max(uid) FROM firewall_status
)
SELECT 'loaded' AS stage, * FROM sizes
UNION ALL SELECT 'repeated', * FROM sizes
UNION ALL SELECT 'created', table_name, 0, NULL FROM sizes

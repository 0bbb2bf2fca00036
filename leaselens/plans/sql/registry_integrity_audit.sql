SELECT 'memberships' AS table_name, uid, 'no_device' AS problem FROM memberships m
WHERE NOT EXISTS (FROM devices d WHERE d.uid = m.device_uid)
UNION ALL SELECT 'memberships', uid, 'no_group' FROM memberships m
WHERE NOT EXISTS (FROM device_groups g WHERE g.uid = m.group_uid)
UNION ALL SELECT 'memberships', uid, 'repeated_pair' FROM memberships m
WHERE uid > (SELECT min(uid) FROM memberships o WHERE o.device_uid = m.device_uid AND o.group_uid = m.group_uid)
UNION ALL SELECT 'device_groups', uid, 'no_name' FROM device_groups WHERE group_name IS NULL
UNION ALL SELECT 'device_groups', uid, 'repeated_name' FROM device_groups g
WHERE uid > (SELECT min(uid) FROM device_groups o
             WHERE lower(rtrim(o.group_name, ' ')) = lower(rtrim(g.group_name, ' ')))
UNION ALL SELECT 'device_groups', uid, 'empty' FROM device_groups WHERE uid NOT IN (SELECT group_uid FROM $intact_pairs)
UNION ALL SELECT 'devices', uid, 'no_address' FROM $device_facts WHERE ip IS NULL
UNION ALL SELECT 'devices', uid, 'no_time' FROM devices WHERE lease_time IS NULL
UNION ALL SELECT 'devices', uid, 'future_time' FROM devices WHERE lease_time > TIMESTAMP '2024-01-31'
UNION ALL SELECT 'devices', uid, 'unknown_source' FROM $device_facts WHERE (source_key IN ('fw', 'form')) IS NOT TRUE

SELECT g.uid AS group_uid, d.uid, name, ip
FROM device_groups g JOIN $device_facts d ON named
WHERE lower(rtrim(group_name, ' ')) IN ('staff', 'guests', 'quarantine')
  AND NOT EXISTS (FROM memberships m WHERE m.group_uid = g.uid AND m.device_uid = d.uid)
ORDER BY g.uid, ip_num NULLS FIRST, d.uid

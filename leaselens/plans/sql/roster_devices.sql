SELECT DISTINCT lower(rtrim(group_name, ' ')) AS group_key, d.uid, name, name_key
FROM memberships m JOIN device_groups g ON g.uid = m.group_uid JOIN $device_facts d ON d.uid = m.device_uid
WHERE group_name IS NOT NULL AND name IS NOT NULL

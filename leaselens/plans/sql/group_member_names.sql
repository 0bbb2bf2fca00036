SELECT group_uid, min(name) AS name
FROM memberships m JOIN $device_facts d ON d.uid = m.device_uid
WHERE group_uid IS NOT NULL AND d.name IS NOT NULL
GROUP BY group_uid, name_key

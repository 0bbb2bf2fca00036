SELECT group_uid, m.uid AS membership_uid, name, ip
FROM memberships m JOIN $device_facts d ON d.uid = m.device_uid
ORDER BY m.uid

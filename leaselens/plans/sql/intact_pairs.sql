SELECT DISTINCT group_uid, device_uid
FROM memberships
WHERE device_uid IN (SELECT uid FROM devices) AND group_uid IN (SELECT uid FROM device_groups)

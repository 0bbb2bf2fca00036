SELECT * FROM device_groups WHERE uid >= 1 ORDER BY uid

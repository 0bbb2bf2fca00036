SELECT *,
       (uid IN (SELECT uid FROM group_changes)) IS TRUE AS by_uid,
       (lower(rtrim(group_name, ' ')) IN (SELECT lower(rtrim(group_name, ' ')) FROM group_changes)) IS TRUE AS by_name
FROM device_groups
WHERE by_uid OR by_name

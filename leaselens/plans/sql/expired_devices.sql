SELECT uid, mac, display_name, lease_time, limit_months,
       (SELECT count(*) FROM memberships m WHERE m.device_uid = d.uid) AS memberships
FROM $device_facts d
WHERE expired

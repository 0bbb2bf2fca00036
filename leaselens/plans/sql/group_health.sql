SELECT g.uid, group_name, count(m.uid) AS memberships, count(m.uid) - count(d.uid) AS orphans,
       count(DISTINCT d.uid) AS devices, count(DISTINCT d.uid) FILTER (exported) AS logged_in,
       count(DISTINCT d.uid) FILTER (expired) AS expiring
FROM device_groups g
LEFT JOIN memberships m ON m.group_uid = g.uid
LEFT JOIN $device_facts d ON d.uid = m.device_uid
GROUP BY 1, 2

WITH members AS $roster_devices
SELECT r.group_key, r.name_key, count(m.uid) AS member_logins, count(*) - count(m.uid) AS inherited_logins
FROM (SELECT DISTINCT group_key, name_key FROM members) r
JOIN $device_facts d ON d.name_key = r.name_key AND exported AND ip IS NOT NULL
LEFT JOIN members m ON m.group_key = r.group_key AND m.uid = d.uid
GROUP BY 1, 2
HAVING inherited_logins > 0

SELECT 'stored' AS origin, uid AS origin_id, * FROM memberships
UNION ALL
SELECT 'added', seq, (SELECT greatest(max(uid), 0) FROM memberships) + row_number() OVER (ORDER BY seq),
       device_uid, group_uid
FROM member_changes
WHERE action = 'add_member' AND group_uid IS NOT NULL AND device_uid IN (SELECT uid FROM devices)

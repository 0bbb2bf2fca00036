SELECT * FROM memberships
WHERE (uid IN (SELECT uid FROM member_changes WHERE action = 'remove_member') AND device_uid <> 0) IS NOT TRUE

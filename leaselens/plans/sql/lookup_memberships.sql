SELECT membership_uid, name, ip FROM $group_members
WHERE membership_uid IN (SELECT uid FROM member_changes WHERE action = 'remove_member')
ORDER BY membership_uid

SELECT 'device_changes' AS form_table, seq, action,
       CASE WHEN action NOT IN ('add_static', 'edit_static', 'set_display_name', 'delete_static', 'delete_dhcp')
            THEN 'unknown_action'
            WHEN action <> 'add_static' AND uid IS NULL THEN 'missing_key'
            WHEN action NOT IN ('add_static', 'edit_static') THEN NULL
            WHEN (length(display_name) BETWEEN 1 AND 50) IS NOT TRUE THEN 'bad_name'
            WHEN ip_num IS NULL THEN 'bad_ip' END AS reject_reason
FROM $device_forms
UNION ALL
SELECT 'group_changes', seq, action,
       CASE WHEN action NOT IN ('add_group', 'edit_group', 'delete_group') THEN 'unknown_action'
            WHEN action <> 'add_group' AND uid IS NULL THEN 'missing_key'
            WHEN action = 'add_group' AND (length(group_name) BETWEEN 1 AND 50) IS NOT TRUE THEN 'bad_name' END
FROM group_changes
UNION ALL
SELECT 'member_changes', seq, action,
       CASE WHEN action NOT IN ('add_member', 'remove_member') THEN 'unknown_action'
            WHEN action = 'add_member' AND (group_uid IS NULL OR device_uid IS NULL) THEN 'missing_key'
            WHEN action = 'remove_member' AND uid IS NULL THEN 'missing_key' END
FROM member_changes

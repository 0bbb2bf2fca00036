SELECT form_table, seq, group_uid, uid, mac, vendor, ip, hostname, display_name, name, lease_time, source
FROM (
    SELECT 'member_changes' AS form_table, seq, group_uid, device_uid AS uid FROM member_changes
    UNION ALL SELECT 'device_changes', seq, NULL, uid FROM device_changes
) JOIN $device_facts USING (uid)

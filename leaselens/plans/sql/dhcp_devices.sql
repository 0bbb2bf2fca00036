SELECT uid, mac, ip, hostname, display_name, lease_time, source
FROM $device_facts
WHERE source_key = 'fw'
ORDER BY ip_num NULLS FIRST, uid

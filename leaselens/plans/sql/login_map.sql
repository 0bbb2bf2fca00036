SELECT name, ip FROM $device_facts WHERE exported ORDER BY ip_num NULLS FIRST, uid

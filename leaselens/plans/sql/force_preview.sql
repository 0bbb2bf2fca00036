SELECT name, ip FROM $device_facts WHERE named AND latest ORDER BY ip_num NULLS FIRST, uid

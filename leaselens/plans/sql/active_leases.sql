SELECT uid, mac, vendor, ip_num, hostname, display_name, lease_time, source FROM $device_facts WHERE active

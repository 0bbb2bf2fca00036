SELECT uid, mac, CASE WHEN source_key = 'fw' THEN coalesce(vendor, maker, 'Unknown') ELSE vendor END AS vendor,
       ip_num, hostname, display_name, lease_time, source
FROM $device_facts LEFT JOIN $prefix_makers ON prefix = lower(rtrim(mac[:8], ' '))

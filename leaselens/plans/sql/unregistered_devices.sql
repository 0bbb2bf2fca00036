SELECT mac_key, seq, polled_at, interface, ip, hostname, coalesce(maker, 'Unknown') AS vendor
FROM $first_lease_per_mac LEFT JOIN $prefix_makers ON prefix = lower(rtrim(mac[:8], ' '))
WHERE mac_key <> 'blank' AND mac_key NOT IN (SELECT mac_key FROM $device_facts)

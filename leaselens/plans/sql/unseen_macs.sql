SELECT row_number() OVER (ORDER BY seq) AS number, mac, seq
FROM $first_lease_per_mac
WHERE mac_key NOT IN (SELECT mac_key FROM $device_facts)

SELECT l.ip, mac_key, coalesce(display_name, l.hostname) AS name, seq, l.lease_time
FROM $accepted_leases l LEFT JOIN $device_facts d USING (mac_key)
QUALIFY row_number() OVER (PARTITION BY l.ip ORDER BY l.lease_time DESC, seq) = 1

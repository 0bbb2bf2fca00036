SELECT mac_key, seq, mac, interface, ip_num, hostname, lease_time
FROM $accepted_leases
QUALIFY row_number() OVER (PARTITION BY mac_key ORDER BY lease_time DESC, seq) = 1

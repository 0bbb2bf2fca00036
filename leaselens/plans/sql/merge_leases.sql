WITH winners AS $newest_lease_per_mac
SELECT uid, d.mac, vendor, coalesce(w.ip_num, d.ip_num) AS ip_num, coalesce(w.hostname, d.hostname) AS hostname,
       display_name, coalesce(w.lease_time, d.lease_time) AS lease_time, source
FROM $device_facts d LEFT JOIN winners w ON w.mac_key = d.mac_key AND w.lease_time > d.lease_time
UNION ALL
SELECT (SELECT greatest(max(uid), 0) FROM devices) + number, n.mac, NULL, ip_num, hostname, NULL, lease_time, 'FW'
FROM $unseen_macs n JOIN winners w ON w.mac_key = lower(n.mac)

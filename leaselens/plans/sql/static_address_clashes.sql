WITH leases AS $accepted_leases
SELECT f.seq, submitted_at,
       concat_ws('.', f.ip_num >> 24, f.ip_num >> 16 & 255, f.ip_num >> 8 & 255, f.ip_num & 255) AS ip,
       mac_key AS holder_mac, l.hostname AS holder_hostname, lease_time,
       f.ip_num IN (SELECT ip_num FROM leases WHERE reserved) AS reserved
FROM $device_forms f
LEFT JOIN leases l ON l.ip_num = f.ip_num AND NOT l.reserved
                  AND lease_time <= submitted_at AND lease_time > submitted_at - INTERVAL 7 DAY
WHERE complete AND (action = 'add_static' OR (action = 'edit_static' AND uid IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY lease_time DESC, l.seq) = 1

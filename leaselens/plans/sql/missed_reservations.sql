WITH reservations AS (
    SELECT * FROM $accepted_leases
    WHERE reserved AND mac_key <> 'blank'
    QUALIFY row_number() OVER (PARTITION BY mac_key ORDER BY seq DESC) = 1
)
SELECT uid, d.mac, seq, d.ip AS stored_ip, r.ip AS reserved_ip,
       d.ip_num IS DISTINCT FROM r.ip_num AS wrong_address, NOT d.reserved AS not_reserved
FROM $device_facts d JOIN reservations r USING (mac_key)
WHERE wrong_address OR not_reserved

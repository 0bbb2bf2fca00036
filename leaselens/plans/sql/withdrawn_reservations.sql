WITH leases AS MATERIALIZED $accepted_leases, records AS MATERIALIZED $traffic_records, reservations AS (
    SELECT *, (SELECT max(polled_at) FROM leases l
               WHERE l.reserved AND l.mac_key = d.mac_key AND l.ip_num = d.ip_num) AS last_confirmed
    FROM $device_facts d
    WHERE reserved
)
SELECT uid, mac, name, ip, last_confirmed, exported,
       (SELECT count(DISTINCT l.mac_key) FROM leases l
        WHERE l.ip_num = r.ip_num AND l.mac_key <> r.mac_key
          AND (r.last_confirmed IS NULL OR l.polled_at > r.last_confirmed)) AS other_macs,
       (SELECT count(*) FROM records t
        WHERE t.ip_num = r.ip_num AND (r.last_confirmed IS NULL OR t.seen_at > r.last_confirmed)) AS records
FROM reservations r
WHERE last_confirmed IS NULL OR last_confirmed <= TIMESTAMP '2024-01-31' - INTERVAL 7 DAY

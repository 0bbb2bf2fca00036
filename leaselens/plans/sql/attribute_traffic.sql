WITH claims AS (
    SELECT ip_num, lease_time, 0 AS kind, seq AS number, mac_key, hostname FROM $accepted_leases
    UNION ALL
    SELECT ip_num, lease_time, 1, uid, mac_key, hostname FROM $device_facts
), latest AS (
    SELECT record_id, seen_at, ip, bytes, lease_time, mac_key, hostname,
           lease_time = TIMESTAMP '1970-01-01 00:00:01' OR lease_time > seen_at - INTERVAL 7 DAY AS held
    FROM $traffic_records r LEFT JOIN claims c ON c.ip_num = r.ip_num AND lease_time <= seen_at
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY lease_time DESC, kind, number) = 1
)
SELECT record_id, seen_at, l.ip, bytes,
       CASE WHEN l.ip IS NULL THEN 'bad_ip' WHEN held IS NULL THEN 'unclaimed' WHEN held THEN 'held' ELSE 'lapsed' END
           AS status,
       CASE WHEN held THEN l.lease_time END AS lease_time,
       CASE WHEN held THEN l.mac_key END AS mac_key,
       d.uid AS device_uid,
       CASE WHEN held THEN coalesce(d.display_name, l.hostname) END AS name
FROM latest l LEFT JOIN $device_facts d ON d.mac_key = CASE WHEN held THEN l.mac_key END

WITH flags AS (
    SELECT seq, mac_key, reserved AS is_reserved,
           row_number() OVER (PARTITION BY mac_key, ip_num, lease_time ORDER BY seq) > 1 AS is_repeated,
           NOT reserved AND max(lease_time) OVER (PARTITION BY mac_key ORDER BY seq) > lease_time AS is_late
    FROM $accepted_leases
)
SELECT CAST(polled_at AS DATE) AS day, coalesce(interface, '') AS interface, count(*) AS entries,
       count(*) FILTER (reject_reason = 'missing_ip') AS missing_ip,
       count(*) FILTER (reject_reason = 'bad_ip') AS bad_ip,
       count(*) FILTER (reject_reason = 'bad_time') AS bad_time,
       count(*) FILTER (reject_reason IS NULL) AS accepted,
       count(*) FILTER (mac_key = 'blank') AS no_mac,
       count(*) FILTER (is_reserved) AS reserved,
       count(*) FILTER (is_repeated) AS repeated,
       count(*) FILTER (is_late) AS late
FROM $normalize_leases LEFT JOIN flags USING (seq)
GROUP BY 1, 2

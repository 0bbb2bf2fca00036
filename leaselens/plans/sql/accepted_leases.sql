-- Each accepted lease with the terms that other statements use.
SELECT *,
       lower(mac) AS mac_key,
       lower(hostname) AS name_key,
       concat_ws('.', ip_num >> 24, ip_num >> 16 & 255, ip_num >> 8 & 255, ip_num & 255) AS ip,
       lease_time = TIMESTAMP '1970-01-01 00:00:01' AS reserved
FROM $normalize_leases
WHERE reject_reason IS NULL

WITH holders AS (
    SELECT * FROM $merge_leases
    WHERE ip_num BETWEEN 0 AND 4294967295
    QUALIFY row_number() OVER (PARTITION BY ip_num ORDER BY lease_time DESC NULLS LAST, uid) = 1
), merged AS (
    SELECT concat_ws('.', ip_num >> 24, ip_num >> 16 & 255, ip_num >> 8 & 255, ip_num & 255) AS ip,
           coalesce(display_name, hostname) AS new_name
    FROM holders
    WHERE (display_name IS NOT NULL OR lower(rtrim(hostname, ' ')) <> 'blank')
      AND (lease_time = TIMESTAMP '1970-01-01 00:00:01' OR lease_time > TIMESTAMP '2024-01-31' - INTERVAL 7 DAY)
)
SELECT ip, name AS old_name, new_name,
       CASE WHEN name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM $login_map_per_ip FULL JOIN merged USING (ip)
WHERE lower(rtrim(name, ' ')) IS DISTINCT FROM lower(rtrim(new_name, ' '))

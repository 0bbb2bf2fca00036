SELECT row_number() OVER (ORDER BY f.seq) AS uid, f.mac, coalesce(maker, 'Unknown') AS vendor, w.ip_num, w.hostname,
       CAST(NULL AS VARCHAR) AS display_name, w.lease_time, 'FW' AS source
FROM $first_lease_per_mac f
JOIN $newest_lease_per_mac w USING (mac_key)
LEFT JOIN $prefix_makers ON prefix = lower(rtrim(f.mac[:8], ' '))

WITH edits AS (
    SELECT * FROM $device_forms WHERE action = 'edit_static' AND complete
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1
)
SELECT uid, mac, vendor, coalesce(e.ip_num, d.ip_num) AS ip_num, d.hostname,
       coalesce(e.display_name, d.display_name) AS display_name,
       CASE WHEN seq IS NULL THEN lease_time ELSE TIMESTAMP '2024-01-31' END AS lease_time, source
FROM devices d LEFT JOIN edits e USING (uid)

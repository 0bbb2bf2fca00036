WITH winners AS (
    SELECT *, 'st' || display_name AS mac, lower(rtrim('st' || display_name, ' ')) AS mac_key FROM $device_forms
    WHERE action = 'add_static' AND complete
    QUALIFY row_number() OVER (PARTITION BY mac_key ORDER BY seq) = 1
)
SELECT * FROM devices
UNION ALL
SELECT (SELECT greatest(max(uid), 0) FROM devices) + row_number() OVER (ORDER BY seq),
       mac, NULL, ip_num, NULL, display_name, TIMESTAMP '2024-01-31', 'form'
FROM winners
WHERE mac_key NOT IN (SELECT mac_key FROM $device_facts)

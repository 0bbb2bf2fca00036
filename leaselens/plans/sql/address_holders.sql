SELECT * FROM $device_facts
WHERE ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip_num ORDER BY lease_time DESC NULLS LAST, uid) = 1

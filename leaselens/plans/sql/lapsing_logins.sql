SELECT uid, name, ip, (source_key = 'form') IS TRUE AS manual, lease_time + INTERVAL 7 DAY AS lapses_at
FROM $device_facts
WHERE exported AND ip IS NOT NULL AND NOT reserved AND lapses_at <= TIMESTAMP '2024-02-01'

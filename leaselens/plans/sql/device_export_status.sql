SELECT uid, max(lease_time) OVER (PARTITION BY ip_num) AS ip_latest_time, named, active, latest, exported
FROM $device_facts

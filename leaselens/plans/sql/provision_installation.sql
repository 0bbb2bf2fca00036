WITH judged AS (
    SELECT 'devices' AS table_name, * REPLACE (date_trunc('second', lease_time) AS lease_time),
           [mac, source] AS short_texts, [vendor, hostname, display_name] AS texts,
           coalesce(abs(ip_num::HUGEINT) < 10 ** 11, true) AS rest_fits
    FROM (SELECT uid, mac, vendor, ip_num, hostname, display_name, lease_time, source FROM devices)
    UNION ALL BY NAME
    SELECT 'device_groups' AS table_name, *, [group_name] AS texts,
           regexp_full_match(coalesce(description, ''), '[\x00-\xff]{0,100}') AS rest_fits
    FROM device_groups
    UNION ALL BY NAME
    SELECT 'firewall_status' AS table_name, *, [uptime] AS short_texts,
           [model, serial, sw_version, app_version, av_version, threat_version, wildfire_version,
            app_date, av_date, threat_date, wildfire_date] AS texts,
           regexp_full_match(coalesce(hostname, ''), '[\x00-\xff]{0,40}') AS rest_fits
    FROM firewall_status
), fitting AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY uid)::INTEGER AS new_uid
    FROM judged
    WHERE rest_fits
      AND list_bool_and([regexp_full_match(text, '[\x00-\xff]{0,20}') FOR text IN short_texts]) IS NOT FALSE
      AND list_bool_and([regexp_full_match(text, '[\x00-\xff]{0,50}') FOR text IN texts]) IS NOT FALSE
), written AS (
    FROM fitting
    UNION ALL BY NAME
    SELECT 'memberships' AS table_name, m.uid, row_number() OVER (ORDER BY m.uid)::INTEGER AS new_uid,
           d.new_uid AS device_uid, g.new_uid AS group_uid
    FROM memberships m
    JOIN fitting d ON d.table_name = 'devices' AND d.uid = m.device_uid
    JOIN fitting g ON g.table_name = 'device_groups' AND g.uid = m.group_uid
), stored AS (
    SELECT table_name, uid FROM judged UNION ALL SELECT 'memberships', uid FROM memberships
)
SELECT table_name, uid,
       CASE WHEN new_uid IS NOT NULL THEN 'written' WHEN table_name = 'memberships' THEN 'orphan' ELSE 'unfit' END
           AS status,
       new_uid,
       coalesce(max(new_uid) OVER (PARTITION BY table_name), (table_name = 'firewall_status')::INTEGER) + 1 AS next_uid,
       mac, vendor, ip_num, hostname, display_name, lease_time, source, group_name, description, device_uid, group_uid,
       uptime, model, serial, sw_version, app_version, av_version, threat_version, wildfire_version,
       app_date, av_date, threat_date, wildfire_date
FROM stored LEFT JOIN written USING (table_name, uid)

WITH installed AS (
    SELECT table_name, uid AS registry_uid, new_uid::BIGINT AS uid, mac, vendor, ip_num, hostname, display_name,
           lease_time, source, group_name, description, device_uid::BIGINT AS device_uid, group_uid::BIGINT AS group_uid
    FROM $provision_installation
    WHERE status = 'written' AND table_name <> 'firewall_status'
), marks AS (
    SELECT table_name, max(uid) AS mark FROM installed GROUP BY ALL
), ends AS (
    SELECT 'devices' AS table_name, 'stored' AS origin, uid AS registry_uid, mac, vendor, ip_num, hostname, display_name,
           date_trunc('second', lease_time) AS lease_time, source,
           coalesce(abs(ip_num::HUGEINT) < 10 ** 11, true)
           AND list_bool_and([regexp_full_match(text, '[\x00-\xff]{0,20}') FOR text IN [mac, source]]) IS NOT FALSE
           AND list_bool_and([regexp_full_match(text, '[\x00-\xff]{0,50}') FOR text IN [vendor, hostname, display_name]])
               IS NOT FALSE AS fits
    FROM (SELECT * EXCLUDE (display_name) FROM $purge_devices)
    JOIN (SELECT uid, display_name FROM $set_display_names) USING (uid)
    UNION ALL BY NAME
    SELECT 'device_groups' AS table_name, origin, uid AS registry_uid, group_name, description,
           regexp_full_match(coalesce(group_name, ''), '[\x00-\xff]{0,50}')
           AND regexp_full_match(coalesce(description, ''), '[\x00-\xff]{0,100}') AS fits
    FROM $add_groups
), keyed_ends AS (
    SELECT ends.*, coalesce(installed.uid, coalesce(mark, 0) + row_number() OVER (
               PARTITION BY table_name, installed.uid IS NULL ORDER BY registry_uid)) AS uid
    FROM ends LEFT JOIN installed USING (table_name, registry_uid) LEFT JOIN marks USING (table_name)
    WHERE fits OR installed.uid IS NOT NULL
), links AS (
    SELECT 'memberships' AS table_name, m.uid AS registry_uid, d.uid AS device_uid, g.uid AS group_uid, true AS fits
    FROM $purge_memberships m
    JOIN (FROM keyed_ends WHERE table_name = 'devices') d ON d.registry_uid = m.device_uid
    JOIN (FROM keyed_ends WHERE table_name = 'device_groups' AND origin = 'stored') g ON g.registry_uid = m.group_uid
), wanted AS (
    FROM keyed_ends
    UNION ALL BY NAME
    SELECT links.*, coalesce(installed.uid, coalesce(mark, 0) + row_number() OVER (
               PARTITION BY installed.uid IS NULL ORDER BY registry_uid)) AS uid
    FROM links LEFT JOIN installed USING (table_name, registry_uid) LEFT JOIN marks USING (table_name)
), compared AS (
    FROM (SELECT table_name, uid, fits, struct_pack(mac, vendor, ip_num, hostname, display_name, lease_time, source,
                                                    group_name, description, device_uid, group_uid) AS fresh
          FROM wanted)
    FULL JOIN (SELECT table_name, uid, struct_pack(mac, vendor, ip_num, hostname, display_name, lease_time, source,
                                                   group_name, description, device_uid, group_uid) AS stale
               FROM installed) USING (table_name, uid)
)
SELECT table_name,
       CASE WHEN fits IS NULL THEN 'delete' WHEN NOT fits THEN 'refuse' WHEN stale IS NULL THEN 'insert'
            WHEN fresh IS NOT DISTINCT FROM stale THEN 'keep' ELSE 'update' END AS action,
       uid, unnest(CASE WHEN fits THEN fresh WHEN NOT fits THEN stale END)
FROM compared

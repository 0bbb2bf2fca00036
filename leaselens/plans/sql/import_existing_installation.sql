SELECT 'devices' AS table_name, UID AS uid, MacAddr AS mac, Vendor AS vendor, IPaddr::BIGINT AS ip_num,
       Hostname AS hostname, DisplayName AS display_name, LeaseTime AS lease_time, Source AS source
FROM old_dhcp
UNION ALL BY NAME
SELECT 'device_groups' AS table_name, UID AS uid, GName AS group_name, "Desc" AS description FROM old_groups
UNION ALL BY NAME
SELECT 'memberships' AS table_name, UID AS uid, DHCP_UID AS device_uid, Group_UID AS group_uid FROM old_group_user_map
UNION ALL BY NAME
SELECT 'firewall_status' AS table_name, UID AS uid, hostname, uptime, model, serial, swversion AS sw_version,
       appversion AS app_version, avversion AS av_version, threatversion AS threat_version,
       wildfireversion AS wildfire_version, appdate AS app_date, avdate AS av_date, threatdate AS threat_date,
       wildfiredate AS wildfire_date
FROM old_fwdata
WHERE hostname <> 'temp'
   OR coalesce(uptime, model, serial, swversion, appversion, avversion, threatversion, wildfireversion,
               appdate, avdate, threatdate, wildfiredate) IS NOT NULL

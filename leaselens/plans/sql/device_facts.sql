-- Each device with the terms that other statements use.
SELECT *,
       lower(rtrim(mac, ' ')) AS mac_key,
       lower(rtrim(source, ' ')) AS source_key,
       coalesce(display_name, hostname) AS name,
       lower(rtrim(coalesce(display_name, hostname), ' ')) AS name_key,
       CASE WHEN ip_num BETWEEN 0 AND 4294967295
            THEN concat_ws('.', ip_num >> 24, ip_num >> 16 & 255, ip_num >> 8 & 255, ip_num & 255) END AS ip,
       (display_name IS NOT NULL OR lower(rtrim(hostname, ' ')) <> 'blank') IS TRUE AS named,
       (lease_time = TIMESTAMP '1970-01-01 00:00:01') IS TRUE AS reserved,
       (lease_time > TIMESTAMP '2024-01-31' - INTERVAL 7 DAY) IS TRUE AS fresh,
       reserved OR fresh AS active,
       named AND active AND latest AS exported,
       CASE WHEN display_name IS NULL THEN 1 ELSE 6 END AS limit_months,
       (NOT reserved AND lease_time < TIMESTAMP '2024-01-31' - to_months(limit_months)) IS TRUE AS expired
FROM (
    SELECT *, (lease_time IN (SELECT max(lease_time) FROM devices GROUP BY ip_num)) IS TRUE AS latest FROM devices
)

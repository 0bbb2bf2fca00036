WITH texts AS (
    SELECT seq, interface, polled_at, trim(COLUMNS(['ip', 'mac', 'hostname', 'leasetime']), e' \t\r\n') FROM raw_leases
), pieces AS (
    SELECT *,
           TRY_CAST(string_split(ip, '.') AS BIGINT[]) AS octets,
           regexp_extract(lower(leasetime),
               '^(?:mon|tue|wed|thu|fri|sat|sun) +([a-z]{3}) +(\d{1,2}) +(\d\d:\d\d:[0-5]\d) +(\d{4})$',
               ['month', 'day', 'clock', 'year']) AS t
    FROM texts
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(octets) <= 255
                THEN octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] END AS ip_num,
           CASE WHEN leasetime IS NULL THEN TIMESTAMP '1970-01-01 00:00:01'
                WHEN t.year <> '0000'
                THEN try_strptime(concat_ws(' ', t.year, t.month, t.day, t.clock), '%Y %b %d %H:%M:%S')
           END AS lease_time
    FROM pieces
)
SELECT seq, interface, polled_at, ip_num,
       coalesce(nullif(mac, ''), 'blank') AS mac,
       coalesce(nullif(hostname, ''), 'blank') AS hostname,
       lease_time,
       CASE WHEN coalesce(ip, '') = '' THEN 'missing_ip'
            WHEN ip_num IS NULL THEN 'bad_ip'
            WHEN lease_time IS NULL THEN 'bad_time' END AS reject_reason
FROM typed

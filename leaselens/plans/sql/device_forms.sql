-- Each device form with its address as a number, and whether it could set a static name and address.
SELECT *, (length(display_name) BETWEEN 1 AND 50 AND ip_num IS NOT NULL) IS TRUE AS complete
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(octets) <= 255
                THEN octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] END AS ip_num
    FROM (SELECT *, TRY_CAST(string_split(ip, '.') AS BIGINT[]) AS octets FROM device_changes)
)

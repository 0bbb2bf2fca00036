-- Each traffic record with its sender's address, if that is valid.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                   THEN string_split(address, '.') END::BIGINT[] AS octets
    FROM (SELECT *, trim(src_ip, ' ' || chr(9) || chr(10) || chr(13)) AS address FROM traffic)
)
SELECT record_id, seen_at, bytes,
       CASE WHEN list_max(octets) <= 255 THEN array_to_string(octets, '.') END AS ip,
       CASE WHEN list_max(octets) <= 255
            THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS ip_num
FROM split

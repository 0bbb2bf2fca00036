WITH records AS (
    SELECT seen_at::DATE AS day, ip, coalesce(bytes, 0) AS bytes, nullif(lower(rtrim(name, ' ')), 'blank') AS sender
    FROM $attribute_traffic
), counted AS (
    SELECT *, 'user' AS kind, sender AS subject FROM records WHERE sender IS NOT NULL
    UNION ALL
    SELECT *, 'unidentified', coalesce(ip, 'invalid') FROM records WHERE sender IS NULL
    UNION ALL
    SELECT records.*, 'group', group_key
    FROM records JOIN (SELECT DISTINCT group_key, name_key FROM $roster_devices) ON name_key = sender
)
SELECT day, kind, subject, count(*) AS records, sum(bytes)::BIGINT AS bytes, count(DISTINCT sender) AS users
FROM counted
GROUP BY day, kind, subject

WITH placed AS (
    SELECT *, regexp_replace(ip, '[0-9]+$', '') AS stem FROM $device_facts WHERE ip IS NOT NULL
), unused AS (
    SELECT stem, host, host - row_number() OVER (PARTITION BY stem ORDER BY host) AS run
    FROM (SELECT stem, unnest(range(1, 255)) AS host FROM (SELECT DISTINCT stem FROM placed))
    WHERE stem || host NOT IN (SELECT ip FROM placed WHERE active OR source_key = 'form')
)
SELECT stem || '0' AS subnet, stem || min(host) AS first_ip, stem || max(host) AS last_ip,
       CAST(count(*) AS INTEGER) AS addresses
FROM unused
GROUP BY stem, run

WITH levels AS (
    SELECT *, unnest([24, 16, 8]) AS prefix_length FROM $device_facts WHERE ip IS NOT NULL
), placed AS (
    SELECT *, ip_num >> (32 - prefix_length) << (32 - prefix_length) AS base FROM levels
)
SELECT concat_ws('.', base >> 24, base >> 16 & 255, base >> 8 & 255, base & 255) AS network, prefix_length,
       count(*) AS devices, count(DISTINCT ip_num) AS addresses,
       count(DISTINCT ip_num) FILTER (active) AS active_addresses,
       active_addresses / pow(2, 32 - prefix_length) AS utilization
FROM placed
GROUP BY base, prefix_length

WITH sized AS (SELECT *, count(*) OVER (PARTITION BY group_uid) AS size FROM $intact_pairs)
SELECT a.group_uid AS group_a, b.group_uid AS group_b, a.size AS size_a, b.size AS size_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.device_uid = b.device_uid AND a.group_uid < b.group_uid
GROUP BY 1, 2, 3, 4
HAVING 2 * count(*) >= a.size + b.size - count(*)

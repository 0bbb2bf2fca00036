SELECT ip, count(*) AS logins, list_sort(list(DISTINCT name_key)) AS names,
       count(*) FILTER (lease_time < newest) AS superseded
FROM (SELECT *, max(lease_time) OVER (PARTITION BY ip_num) AS newest FROM $device_facts)
WHERE exported AND ip IS NOT NULL
GROUP BY ip
HAVING count(DISTINCT name_key) > 1

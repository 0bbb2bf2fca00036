SELECT ip_num, max(lease_time) AS lease_time FROM devices GROUP BY ip_num

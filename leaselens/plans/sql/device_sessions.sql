WITH paired AS (
    SELECT *, lag(lease_time) OVER (PARTITION BY mac_key ORDER BY lease_time) AS earlier FROM $traceable_leases
), numbered AS (
    SELECT *, count(*) FILTER (lease_time >= earlier + INTERVAL 7 DAY)
              OVER (PARTITION BY mac_key ORDER BY lease_time) AS spell
    FROM paired
)
SELECT mac_key, min(lease_time) AS first_lease, max(lease_time) AS last_lease,
       count(DISTINCT lease_time) AS renewals, count(DISTINCT ip_num) AS addresses
FROM numbered
GROUP BY mac_key, spell

WITH marked AS (
    SELECT *, min(subnet) OVER near <> max(subnet) OVER near AS is_concurrent
    FROM (SELECT DISTINCT mac_key, ip_num >> 8 AS subnet, lease_time FROM $traceable_leases)
    WINDOW near AS (PARTITION BY mac_key ORDER BY lease_time
                    RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING)
)
SELECT mac_key, count(*) AS sightings, count(*) FILTER (is_concurrent) AS concurrent,
       count(DISTINCT subnet) FILTER (is_concurrent) AS subnets,
       min(lease_time) FILTER (is_concurrent) AS first_concurrent
FROM marked
GROUP BY mac_key
HAVING concurrent > 0

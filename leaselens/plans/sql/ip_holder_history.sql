WITH grants AS (
    SELECT * FROM $accepted_leases WHERE NOT reserved
    QUALIFY row_number() OVER (PARTITION BY ip, lease_time ORDER BY seq) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY lease_time)
              - row_number() OVER (PARTITION BY ip, mac_key ORDER BY lease_time) AS run
    FROM grants
)
SELECT ip, min(lease_time) AS valid_from,
       lead(min(lease_time)) OVER (PARTITION BY ip ORDER BY min(lease_time)) AS valid_to,
       mac_key, arg_min(hostname, lease_time) AS hostname, count(*) AS leases
FROM numbered
GROUP BY ip, mac_key, run

WITH announced AS (
    SELECT * FROM $traceable_leases WHERE name_key <> 'blank'
    QUALIFY row_number() OVER (PARTITION BY mac_key, lease_time ORDER BY seq) = 1
)
SELECT mac_key, lease_time, lag(hostname) OVER (PARTITION BY mac_key ORDER BY lease_time) AS old_hostname,
       hostname AS new_hostname
FROM announced
QUALIFY lower(old_hostname) <> name_key

SELECT min(seq) AS seq, interface, ip_num, mac, hostname, lease_time, max(seq) AS last_seq,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at, count(*) AS sightings
FROM $accepted_leases
GROUP BY interface, ip_num, mac, hostname, lease_time

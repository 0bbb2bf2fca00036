SELECT date_trunc('hour', polled_at) AS hour_start, coalesce(interface, '') AS interface,
       count(*) AS entries, count(reject_reason) AS rejected,
       count(*) FILTER (reject_reason IS NULL AND lease_time = TIMESTAMP '1970-01-01 00:00:01') AS reserved,
       count(*) FILTER (reject_reason IS NULL AND lower(hostname) = 'blank') AS unnamed
FROM $normalize_leases
GROUP BY 1, 2

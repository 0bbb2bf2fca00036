SELECT * FROM $accepted_leases QUALIFY row_number() OVER (PARTITION BY mac_key ORDER BY seq) = 1

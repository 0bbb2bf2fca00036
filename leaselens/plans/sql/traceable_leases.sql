SELECT * FROM $accepted_leases WHERE NOT reserved AND mac_key <> 'blank'

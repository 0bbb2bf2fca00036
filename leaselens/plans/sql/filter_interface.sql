SELECT * FROM raw_leases WHERE interface = 'ethernet1/2'

SELECT name, ip FROM $address_holders WHERE named AND active ORDER BY ip_num

SELECT ip_num, ip, uid, mac, name, lease_time FROM $address_holders

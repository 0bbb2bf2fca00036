SELECT uid, name, ip FROM $device_facts WHERE named

SELECT * FROM memberships m WHERE NOT EXISTS (FROM $device_facts d WHERE d.uid = m.device_uid AND expired)

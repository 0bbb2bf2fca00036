SELECT mac_key, seq, l.lease_time, d.uid AS device_uid,
       CASE WHEN d.uid IS NULL THEN 'insert' WHEN l.lease_time > d.lease_time THEN 'update' ELSE 'ignore' END AS action
FROM $newest_lease_per_mac l LEFT JOIN $device_facts d USING (mac_key)

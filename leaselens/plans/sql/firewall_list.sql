SELECT name, ip FROM $device_facts
WHERE source_key = 'form' OR reserved OR (named AND latest AND fresh AND source_key = 'fw')
ORDER BY ip_num NULLS FIRST, uid

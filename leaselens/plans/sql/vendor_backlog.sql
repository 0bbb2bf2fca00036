SELECT mac FROM $device_facts WHERE source_key = 'fw' AND vendor IS NULL

WITH edits AS (
    SELECT * FROM device_changes WHERE action = 'set_display_name'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1
)
SELECT d.* REPLACE (CASE WHEN seq IS NULL THEN d.display_name ELSE e.display_name END AS display_name)
FROM devices d LEFT JOIN edits e ON e.uid = d.uid

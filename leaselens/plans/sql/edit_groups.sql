WITH edits AS (
    SELECT * FROM group_changes WHERE action = 'edit_group'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1
)
SELECT uid, g.group_name, CASE WHEN seq IS NULL THEN g.description ELSE e.description END AS description
FROM device_groups g LEFT JOIN edits e USING (uid)

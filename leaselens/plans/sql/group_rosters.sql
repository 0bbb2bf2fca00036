WITH titles AS (
    SELECT lower(rtrim(group_name, ' ')) AS group_key, min(group_name) AS group_name
    FROM device_groups WHERE group_name IS NOT NULL GROUP BY 1
), names AS (
    SELECT group_key, min(name) AS name FROM $roster_devices GROUP BY group_key, name_key
)
SELECT group_name, coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS members
FROM titles LEFT JOIN names USING (group_key)
GROUP BY group_name

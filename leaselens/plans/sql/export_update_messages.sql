WITH rosters AS $group_rosters, entries AS (
    SELECT 'login' AS kind, NULL AS group_name, name, ip FROM $login_map WHERE ip IS NOT NULL
    UNION ALL SELECT 'group', group_name, NULL, NULL FROM rosters
    UNION ALL SELECT 'member', group_name, unnest(members), NULL FROM rosters
)
SELECT kind,
       regexp_replace(COLUMNS(['group_name', 'name']), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g'),
       ip
FROM entries

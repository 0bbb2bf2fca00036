WITH RECURSIVE pairs AS (
    SELECT group_a, group_b FROM $group_overlap WHERE 5 * shared >= 4 * (size_a + size_b - shared)
), links(a, b) AS (
    SELECT group_a, group_b FROM pairs UNION SELECT group_b, group_a FROM pairs
), reach(a, b) AS (
    SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), sets AS (
    SELECT a AS group_uid, min(b) AS set_uid FROM reach GROUP BY a
), sizes AS (
    SELECT set_uid, count(DISTINCT group_uid) AS set_groups, count(DISTINCT device_uid) AS set_devices
    FROM sets JOIN $intact_pairs USING (group_uid) GROUP BY set_uid
)
SELECT group_uid, set_uid, set_groups, set_devices FROM sets JOIN sizes USING (set_uid)

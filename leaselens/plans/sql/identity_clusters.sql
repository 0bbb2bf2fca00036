WITH RECURSIVE seen AS (
    SELECT DISTINCT mac_key, name_key FROM $accepted_leases WHERE mac_key <> 'blank'
), telling AS (
    SELECT * FROM seen WHERE name_key <> 'blank'
    QUALIFY count(*) OVER (PARTITION BY mac_key) <= 20 AND count(*) OVER (PARTITION BY name_key) <= 20
), links(a, b) AS (
    SELECT DISTINCT one.mac_key, other.mac_key FROM telling one JOIN telling other USING (name_key)
), reach(a, b) AS (
    SELECT mac_key, mac_key FROM seen UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS mac_key, min(b) AS cluster_mac, count(*) AS cluster_size FROM reach GROUP BY a

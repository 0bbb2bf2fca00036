SELECT lower(rtrim(e.vendor, ' ')) AS vendor_key, count(*) AS devices, count(*) FILTER (named) AS named,
       count(*) FILTER (active) AS active, count(*) / sum(count(*)) OVER () AS share
FROM $enrich_vendors e JOIN $device_facts d USING (uid)
WHERE source_key = 'fw'
GROUP BY 1

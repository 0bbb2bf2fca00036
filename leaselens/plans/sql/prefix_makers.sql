SELECT lower(rtrim(prefix, ' ')) AS prefix, min(replace(vendor, '，', '')) AS maker FROM mac_vendors GROUP BY 1

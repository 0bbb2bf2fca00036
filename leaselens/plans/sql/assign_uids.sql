WITH unseen AS $unseen_macs, ahead AS (
    SELECT (SELECT greatest(max(uid), 0) FROM devices) + step AS uid
    FROM (SELECT unnest(generate_series(1, (SELECT count(*) FROM unseen) + count(*))) AS step FROM memberships)
), free AS (
    SELECT uid, row_number() OVER (ORDER BY uid) AS number
    FROM ahead
    WHERE NOT EXISTS (FROM memberships WHERE device_uid = ahead.uid)
)
SELECT uid, mac, seq FROM unseen JOIN free USING (number)

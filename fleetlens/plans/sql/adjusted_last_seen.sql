-- Online devices count as seen at the run time (2026-12-01 00:00:00 UTC).
WITH d AS (
    SELECT id, uid, online,
           CASE WHEN lastSeen >= -62135596800000 AND lastSeen < 253402300800000
                THEN make_timestamp(lastSeen * 1000) END AS last_seen
    FROM rmm_devices
)
SELECT id, uid, online, last_seen,
       CASE WHEN online THEN TIMESTAMP '2026-12-01 00:00:00' ELSE last_seen END AS adjusted_last_seen
FROM d

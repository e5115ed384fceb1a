-- 1 when the time is strictly before the run time minus 30 days (2026-11-01 00:00:00).
WITH d AS (
    SELECT id, uid, online,
           CASE WHEN lastSeen >= -62135596800000 AND lastSeen < 253402300800000
                THEN make_timestamp(lastSeen * 1000) END AS last_seen,
           CASE WHEN lastReboot >= -62135596800000 AND lastReboot < 253402300800000
                THEN make_timestamp(lastReboot * 1000) END AS last_reboot,
           CASE WHEN lastAuditDate >= -62135596800000 AND lastAuditDate < 253402300800000
                THEN make_timestamp(lastAuditDate * 1000) END AS last_audit_date
    FROM rmm_devices
), a AS (
    SELECT *, CASE WHEN online THEN TIMESTAMP '2026-12-01 00:00:00' ELSE last_seen END AS adjusted_last_seen
    FROM d
)
SELECT id, uid,
       CASE WHEN last_audit_date < TIMESTAMP '2026-11-01 00:00:00' THEN 1 ELSE 0 END AS no_audit_last_30_days,
       CASE WHEN adjusted_last_seen < TIMESTAMP '2026-11-01 00:00:00' THEN 1 ELSE 0 END AS offline_last_30_days,
       CASE WHEN last_reboot < TIMESTAMP '2026-11-01 00:00:00' THEN 1 ELSE 0 END AS no_reboot_last_30_days
FROM a

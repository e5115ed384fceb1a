-- Per UTC day of the alert time, feed and priority: distinct alerts and muted alerts.
WITH a AS (
    SELECT alertUid AS alert_uid, feed, priority, muted,
           CAST(CASE WHEN "timestamp" >= -62135596800000 AND "timestamp" < 253402300800000 THEN make_timestamp("timestamp" * 1000) END AS DATE) AS day
    FROM rmm_alerts
), per_alert AS (
    SELECT day, feed, priority, alert_uid, max(CAST(muted AS INTEGER)) AS muted
    FROM a WHERE day IS NOT NULL GROUP BY day, feed, priority, alert_uid
)
SELECT day, feed, priority, count(*) AS alerts, count(*) FILTER (WHERE muted = 1) AS muted_alerts
FROM per_alert GROUP BY day, feed, priority

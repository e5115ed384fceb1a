-- Unknown resolver label and zero auto-resolve minutes for missing values.
SELECT alertUid AS alert_uid, feed, page_no, page_pos,
       coalesce(resolvedBy, 'UNKNOWN') AS resolved_by,
       coalesce(autoresolveMins, 0) AS autoresolve_mins,
       CASE WHEN "timestamp" >= -62135596800000 AND "timestamp" < 253402300800000 THEN make_timestamp("timestamp" * 1000) END AS "timestamp",
       CASE WHEN resolvedOn >= -62135596800000 AND resolvedOn < 253402300800000 THEN make_timestamp(resolvedOn * 1000) END AS resolved_on
FROM rmm_alerts

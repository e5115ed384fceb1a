-- Landed dates and JSON documents that cannot be read.
SELECT 'rmm_devices' AS source_table, uid AS record_id, 'lastSeen' AS field, CAST(lastSeen AS VARCHAR) AS raw_value FROM rmm_devices
WHERE lastSeen < -62135596800000 OR lastSeen >= 253402300800000
UNION ALL
SELECT 'rmm_devices' AS source_table, uid AS record_id, 'lastReboot' AS field, CAST(lastReboot AS VARCHAR) AS raw_value FROM rmm_devices
WHERE lastReboot < -62135596800000 OR lastReboot >= 253402300800000
UNION ALL
SELECT 'rmm_devices' AS source_table, uid AS record_id, 'lastAuditDate' AS field, CAST(lastAuditDate AS VARCHAR) AS raw_value FROM rmm_devices
WHERE lastAuditDate < -62135596800000 OR lastAuditDate >= 253402300800000
UNION ALL
SELECT 'rmm_devices' AS source_table, uid AS record_id, 'creationDate' AS field, CAST(creationDate AS VARCHAR) AS raw_value FROM rmm_devices
WHERE creationDate < -62135596800000 OR creationDate >= 253402300800000
UNION ALL
SELECT 'rmm_alerts' AS source_table, alertUid AS record_id, 'timestamp' AS field, CAST("timestamp" AS VARCHAR) AS raw_value FROM rmm_alerts
WHERE "timestamp" < -62135596800000 OR "timestamp" >= 253402300800000
UNION ALL
SELECT 'rmm_alerts' AS source_table, alertUid AS record_id, 'resolvedOn' AS field, CAST(resolvedOn AS VARCHAR) AS raw_value FROM rmm_alerts
WHERE resolvedOn < -62135596800000 OR resolvedOn >= 253402300800000
UNION ALL
SELECT 'rmm_alerts' AS source_table, alertUid AS record_id, 'alertContext' AS field, CAST(alertContext AS VARCHAR) AS raw_value FROM rmm_alerts
WHERE alertContext IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(alertContext) THEN json_type(alertContext) = 'OBJECT' END, false)
UNION ALL
SELECT 'rmm_activity_logs' AS source_table, id AS record_id, 'details' AS field, CAST(details AS VARCHAR) AS raw_value FROM rmm_activity_logs
WHERE details IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(details) THEN json_type(details) = 'OBJECT' END, false)
UNION ALL
SELECT 'eol_windows' AS source_table, cycle AS record_id, 'releaseDate' AS field, CAST(releaseDate AS VARCHAR) AS raw_value FROM eol_windows
WHERE releaseDate IS NOT NULL AND NOT coalesce(regexp_full_match(releaseDate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(releaseDate AS DATE) IS NOT NULL, false)
UNION ALL
SELECT 'eol_windows' AS source_table, cycle AS record_id, 'eol' AS field, CAST(eol AS VARCHAR) AS raw_value FROM eol_windows
WHERE eol <> 'false' AND NOT coalesce(regexp_full_match(eol, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(eol AS DATE) IS NOT NULL, false)

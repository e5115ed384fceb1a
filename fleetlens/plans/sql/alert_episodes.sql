-- Repeated alerts of one label on a device, at most 24 hours apart, as episodes.
WITH labelled AS (
WITH a AS (
    SELECT alertUid AS alert_uid, feed, page_no, page_pos, alertContext AS ctx,
           alertSourceInfo.siteName AS client,
           CASE WHEN json_valid(alertContext) AND json_type(alertContext) = 'OBJECT' THEN alertContext END AS j
    FROM rmm_alerts
), c AS (
    SELECT *,
           CASE WHEN json_type(j, '$."@class"') IS NOT NULL AND json_type(j, '$."@class"') <> 'NULL' THEN json_extract_string(j, '$."@class"') END AS cls,
           CASE WHEN json_type(j, '$.diskName') IS NOT NULL AND json_type(j, '$.diskName') <> 'NULL' THEN json_extract_string(j, '$.diskName') END AS disk_name,
           CASE WHEN json_type(j, '$.totalVolume') IS NOT NULL AND json_type(j, '$.totalVolume') <> 'NULL' THEN json_extract_string(j, '$.totalVolume') END AS total_volume,
           CASE WHEN json_type(j, '$.freeSpace') IS NOT NULL AND json_type(j, '$.freeSpace') <> 'NULL' THEN json_extract_string(j, '$.freeSpace') END AS free_space,
           CASE WHEN json_type(j, '$.percentage') IS NOT NULL AND json_type(j, '$.percentage') <> 'NULL' THEN json_extract_string(j, '$.percentage') END AS percentage,
           CASE WHEN json_type(j, '$.type') IS NOT NULL AND json_type(j, '$.type') <> 'NULL' THEN json_extract_string(j, '$.type') END AS ctx_type,
           CASE WHEN json_type(j, '$.serviceName') IS NOT NULL AND json_type(j, '$.serviceName') <> 'NULL' THEN json_extract_string(j, '$.serviceName') END AS service_name,
           CASE WHEN json_type(j, '$.status') IS NOT NULL AND json_type(j, '$.status') <> 'NULL' THEN json_extract_string(j, '$.status') END AS status,
           CASE WHEN json_type(j, '$.lastTriggered') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.lastTriggered') AS BIGINT) END AS last_triggered,
           CASE WHEN json_type(j, '$.samples') IS NOT NULL AND json_type(j, '$.samples') <> 'NULL'
                THEN CAST(json_extract(j, '$.samples') AS VARCHAR) END AS samples_text,
           CASE WHEN json_type(j, '$.samples') = 'OBJECT' THEN json_extract(j, '$.samples') END AS s
    FROM a
), x AS (
    SELECT *,
           json_extract_string(s, '$.Status') AS s_status_cap,
           json_extract_string(s, '$.STATUS') AS s_status_upper,
           json_extract_string(s, '$.status') AS s_status,
           json_extract_string(s, '$.alert') AS s_alert,
           json_extract_string(s, '$.Alert') AS s_alert_cap,
           replace(replace(lower(service_name), 'service', ''), ' ', '') AS squeezed
    FROM c
)
SELECT alert_uid, feed, page_no, page_pos, cls AS alert_class,
       CASE WHEN cls = 'online_offline_status_ctx' THEN 'Offline Alert'
            WHEN cls = 'perf_disk_usage_ctx' AND regexp_matches(disk_name, '[A-Z]') THEN 'Disk Usage High'
            WHEN cls = 'perf_resource_usage_ctx' AND percentage IS NOT NULL THEN 'CPU High'
            WHEN regexp_matches(ctx, '\bSophos\b') THEN 'Sophos Automation Failed'
            WHEN cls = 'srvc_status_ctx' AND lower(status) = 'stopped'
                 THEN upper(substring(squeezed, 1, 1)) || substring(squeezed, 2) || ' Stopped'
            WHEN s_status_cap = 'Manual Maintenance' THEN 'Backup Failed'
            WHEN s_status_upper = 'Domain Zone DISABLED!'
                 OR regexp_full_match(s_alert, '((private|public|domain) )+profile is disabled')
                 THEN 'Windows Firewall Disabled'
            WHEN regexp_matches(s_status, '(?i).+webremote.+') THEN 'DattoRMM WebRemote Error'
            WHEN regexp_matches(ctx, '(?i)\brmm\b') OR s_status_cap = 'Atera Agent is not running.'
                 OR s_alert_cap IN ('Healthy', 'Unsupported OS. Requires Server 2012 and up or Windows 8.1 and up.')
                 THEN 'Competitor RMM Found'
            WHEN contains(lower(s_alert), 'opendns') THEN 'OpenDNS Automation Failed'
            WHEN contains(lower(s_status), 'wsus') THEN 'WSUS Misconfigured'
       END AS alert_label
FROM x
), alerts AS (
    SELECT l.alert_uid, l.alert_label, r.alertSourceInfo.deviceUid AS device_uid, r.feed,
           CASE WHEN "timestamp" >= -62135596800000 AND "timestamp" < 253402300800000 THEN make_timestamp("timestamp" * 1000) END AS moment
    FROM labelled l JOIN rmm_alerts r USING (feed, page_no, page_pos)
), steps AS (
    SELECT *, lag(moment) OVER series AS before
    FROM alerts WHERE device_uid IS NOT NULL AND moment IS NOT NULL
    WINDOW series AS (PARTITION BY device_uid, alert_label ORDER BY moment)
), numbered AS (
    SELECT *, count(CASE WHEN before IS NULL OR moment > before + INTERVAL 24 HOUR THEN 1 END)
              OVER (PARTITION BY device_uid, alert_label ORDER BY moment) AS episode
    FROM steps
)
SELECT device_uid, alert_label, min(moment) AS episode_start, max(moment) AS episode_end,
       count(DISTINCT alert_uid) AS alerts,
       count(DISTINCT CASE WHEN alert_uid NOT IN (SELECT alertUid FROM rmm_alerts WHERE feed = 'resolved')
                           THEN alert_uid END) AS open_alerts
FROM numbered GROUP BY device_uid, alert_label, episode

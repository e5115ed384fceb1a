-- Every alert facet side by side, one row per normalized alert row of both feeds.
WITH alerts AS (
    SELECT alertUid AS alert_uid, feed, page_no, page_pos, priority, diagnostics, resolved,
           resolvedBy AS resolved_by, CASE WHEN resolvedOn >= -62135596800000 AND resolvedOn < 253402300800000 THEN make_timestamp(resolvedOn * 1000) END AS resolved_on, muted,
           ticketNumber AS ticket_number, CASE WHEN "timestamp" >= -62135596800000 AND "timestamp" < 253402300800000 THEN make_timestamp("timestamp" * 1000) END AS "timestamp",
           autoresolveMins AS autoresolve_mins, alertContext AS alert_context,
           responseActions AS response_actions,
           alertSourceInfo.deviceUid AS device_uid,
           upper(replace(alertSourceInfo.deviceName, 'ß', 'ss')) AS hostname,
           alertSourceInfo.siteUid AS site_uid, alertSourceInfo.siteName AS site_name,
           alertMonitorInfo.createsTicket AS creates_ticket, alertMonitorInfo.sendsEmails AS sends_emails
    FROM rmm_alerts
),
a AS (
    SELECT *, alert_context AS ctx,
           CASE WHEN json_valid(alert_context) AND json_type(alert_context) = 'OBJECT' THEN alert_context END AS j
    FROM alerts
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
SELECT alert_uid, feed, page_no, page_pos, priority, resolved, resolved_on, muted, ticket_number,
       "timestamp", device_uid, hostname, site_uid, site_name, creates_ticket, sends_emails,
       coalesce(resolved_by, 'UNKNOWN') AS resolved_by,
       coalesce(autoresolve_mins, 0) AS autoresolve_mins,
       CASE WHEN response_actions IS NULL
            THEN '[{"action_time": 0, "action_type": null, "description": null, '
                 || '"action_reference": null, "action_reference_int": null}]'
            ELSE CAST(to_json(response_actions) AS VARCHAR) END AS response_actions_json,
       CASE WHEN diagnostics IS NULL OR diagnostics = '' THEN NULL
            ELSE substring(replace(replace(diagnostics, chr(13), ' '), chr(10), ' '), 1, 500) END AS diagnostics,
       cls AS alert_context_class,
       samples_text AS alert_context_samples,
       disk_name AS alert_context_disk_name,
       total_volume AS alert_context_total_volume,
       free_space AS alert_context_free_space,
       percentage AS alert_context_percentage,
       ctx_type AS alert_context_type,
       service_name AS alert_context_service_name,
       status AS alert_context_status,
       date_trunc('second', CASE WHEN last_triggered >= -62135596800000 AND last_triggered < 253402300800000 THEN make_timestamp(last_triggered * 1000) END) AS alert_context_last_triggered,
       cls AS alert_class,
       CASE WHEN cls = 'comp_script_ctx' THEN samples_text END AS samples_json,
       CASE WHEN cls = 'perf_disk_usage_ctx' AND regexp_matches(disk_name, '([A-Z])')
            THEN regexp_extract(disk_name, '([A-Z])', 1) END AS disk_drive,
       CASE WHEN cls = 'perf_disk_usage_ctx' THEN total_volume END AS disk_total,
       CASE WHEN cls = 'perf_disk_usage_ctx' THEN free_space END AS disk_free,
       CASE WHEN cls = 'perf_disk_usage_ctx' AND TRY_CAST(total_volume AS DOUBLE) <> 0
            THEN round(TRY_CAST(free_space AS DOUBLE) / TRY_CAST(total_volume AS DOUBLE) * 100, 2) END AS disk_percent_remaining,
       CASE WHEN cls = 'perf_resource_usage_ctx' THEN percentage END AS resource_percentage,
       CASE WHEN cls = 'perf_resource_usage_ctx' THEN ctx_type END AS resource_type,
       CASE WHEN cls = 'online_offline_status_ctx' THEN 'OFFLINE' END AS offline_status,
       CASE WHEN cls = 'srvc_status_ctx' THEN service_name END AS service_name,
       CASE WHEN cls = 'srvc_status_ctx' THEN status END AS service_status,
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
       END AS alert_label,
       CASE WHEN cls = 'comp_script_ctx' AND s IS NOT NULL THEN
           array_to_string(
               list_transform(
                   list_filter(regexp_extract_all(CAST(s AS VARCHAR), '["'']([\w.\s\-,]+)["'']', 1),
                               lambda p: p NOT IN ('status', 'alert')),
                   lambda p: trim(lower(p), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
               ' - ')
       END AS status_text
FROM x

-- Each distinct device row with its end-of-life state, alerts and patch history.
WITH dev_raw AS (
    SELECT id, uid,
           CASE WHEN siteName IN ('', 'null') THEN NULL ELSE siteName END AS site_name,
           CASE WHEN upper(replace(hostname, 'ß', 'ss')) IN ('', 'null') THEN NULL ELSE upper(replace(hostname, 'ß', 'ss')) END AS hostname,
           CASE WHEN operatingSystem IN ('', 'null') THEN NULL ELSE operatingSystem END AS operating_system,
           CASE WHEN deviceType.category IN ('', 'null') THEN NULL ELSE deviceType.category END AS category,
           CASE WHEN deviceType."type" IN ('', 'null') THEN NULL ELSE deviceType."type" END AS "type",
           online,
           CASE WHEN lastSeen >= -62135596800000 AND lastSeen < 253402300800000 THEN make_timestamp(lastSeen * 1000) END AS last_seen,
           CASE WHEN lastReboot >= -62135596800000 AND lastReboot < 253402300800000 THEN make_timestamp(lastReboot * 1000) END AS last_reboot,
           CASE WHEN lastAuditDate >= -62135596800000 AND lastAuditDate < 253402300800000 THEN make_timestamp(lastAuditDate * 1000) END AS last_audit_date,
           CASE WHEN creationDate >= -62135596800000 AND creationDate < 253402300800000 THEN make_timestamp(creationDate * 1000) END AS creation_date,
           CASE WHEN webRemoteUrl IN ('', 'null') THEN NULL ELSE webRemoteUrl END AS web_remote_url,
           CASE WHEN udf.udf10 IN ('', 'null') THEN NULL ELSE udf.udf10 END AS local_timezone,
           coalesce(contains(lower(deviceType.category), 'server'), false) AS is_server,
           CASE WHEN CASE WHEN patchManagement.patchStatus IS NULL OR patchManagement.patchStatus = '' THEN NULL ELSE trim(regexp_replace(patchManagement.patchStatus, '([A-Z])', ' \1', 'g')) END IN ('', 'null') THEN NULL ELSE CASE WHEN patchManagement.patchStatus IS NULL OR patchManagement.patchStatus = '' THEN NULL ELSE trim(regexp_replace(patchManagement.patchStatus, '([A-Z])', ' \1', 'g')) END END AS patch_status,
           patchManagement.patchesApprovedPending AS patches_approved_pending,
           patchManagement.patchesInstalled AS patches_installed
    FROM rmm_devices
), dev_a AS (
    SELECT *,
           CASE WHEN online THEN TIMESTAMP '2026-12-01 00:00:00' ELSE last_seen END AS adjusted_last_seen,
           patches_installed * 10000 AS pn, patches_installed + patches_approved_pending AS pt,
           lower(coalesce(operating_system, '')) AS low
    FROM dev_raw
), dev_b AS (
    SELECT *,
           CASE WHEN patches_installed IS NULL OR patches_approved_pending IS NULL THEN NULL
                WHEN pt = 0 THEN 0.0
                ELSE (pn // pt + CASE WHEN 2 * (pn % pt) > pt OR (2 * (pn % pt) = pt AND (pn // pt) % 2 = 1)
                                      THEN 1 ELSE 0 END) / 100.0 END AS patch_status_percentage,
           CASE WHEN last_audit_date < TIMESTAMP '2026-11-01 00:00:00' THEN 1 ELSE 0 END AS no_audit_last_30_days,
           CASE WHEN adjusted_last_seen < TIMESTAMP '2026-11-01 00:00:00' THEN 1 ELSE 0 END AS offline_last_30_days,
           CASE WHEN last_reboot < TIMESTAMP '2026-11-01 00:00:00' THEN 1 ELSE 0 END AS no_reboot_last_30_days,
           CASE WHEN regexp_matches(operating_system, '(.*)\s\d+\.\d+\.\d+') THEN regexp_extract(operating_system, '(.*)\s\d+\.\d+\.\d+', 1) END AS os_name,
           CASE WHEN regexp_matches(operating_system, '.*\s(\d+\.\d+\.\d+)') THEN regexp_extract(operating_system, '.*\s(\d+\.\d+\.\d+)', 1) END AS os_build,
           trim(CASE WHEN regexp_matches(operating_system, '^(?:\w{5,}\s)+([\dA-Z.]{1,4}\s?(?:R2)?)') THEN regexp_extract(operating_system, '^(?:\w{5,}\s)+([\dA-Z.]{1,4}\s?(?:R2)?)', 1) END, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS release_info,
           CASE WHEN contains(low, 'windows') THEN 'Microsoft' WHEN contains(low, 'linux') THEN 'Linux'
                WHEN contains(low, 'mac') THEN 'MacOS' ELSE 'Unknown' END AS os_type,
           contains(low, ' lts') AS os_is_lts,
           CASE WHEN regexp_matches(hostname, '^(EC2AMAZ|WSAMZN|IP-)\b') THEN 'AWS' END AS cloud_category,
           CASE WHEN regexp_matches(hostname, '^(EC2AMAZ|WSAMZN|IP-)\b') THEN 'Workspace' END AS cloud_type
    FROM dev_a
), devices AS (
    SELECT *,
           CASE WHEN os_type <> 'Microsoft' THEN NULL
                WHEN contains(low, ' pro') OR contains(low, ' home') OR contains(low, ' workstations')
                     OR contains(low, ' business') THEN 'Workstation'
                WHEN contains(low, 'enterprise') THEN 'Enterprise'
                WHEN contains(low, 'iot') THEN 'IoT'
                ELSE 'Standard' END AS os_release_edition
    FROM dev_b
),
lc_norm AS (
    SELECT cycle,
           releaseLabel AS release_label,
           coalesce(feed = 'windows-server', false) AS is_server,
           CASE WHEN regexp_full_match(releaseDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(releaseDate AS DATE) END AS release_date,
           CASE WHEN regexp_full_match(eol, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(eol AS DATE) END AS eol_date,
           latest AS os_build,
           link,
           lts AS os_is_lts
    FROM eol_windows
),
lc_parts AS (
    SELECT *,
           CASE WHEN regexp_matches(cycle, '^(\w{4})') THEN regexp_extract(cycle, '^(\w{4})', 1) END AS head,
           coalesce(CASE WHEN regexp_matches(cycle, '^(\d{2}[A-Z]\d)') THEN regexp_extract(cycle, '^(\d{2}[A-Z]\d)', 1) END, CASE WHEN regexp_matches(cycle, '-(R2)') THEN regexp_extract(cycle, '-(R2)', 1) END, CASE WHEN regexp_matches(cycle, '^(\w{4})') THEN regexp_extract(cycle, '^(\w{4})', 1) END) AS version,
           CASE WHEN regexp_matches(release_label, '^(\S+)') THEN regexp_extract(release_label, '^(\S+)', 1) END AS model,
           CASE WHEN regexp_matches(cycle, '.*(SP\d+)') THEN regexp_extract(cycle, '.*(SP\d+)', 1) END AS service_pack,
           CASE WHEN contains(lower(coalesce(release_label, '')), 'iot') THEN 'IoT'
                WHEN contains(lower(coalesce(release_label, '')), '(e)') THEN 'Enterprise'
                WHEN contains(lower(coalesce(release_label, '')), '(w)') THEN 'Workstation'
                ELSE 'Standard' END AS os_release_edition
    FROM lc_norm
), lc_parsed AS (
    SELECT *,
           CASE WHEN starts_with(coalesce(version, model), 'R2') AND head IS NOT NULL THEN head || ' R2'
                ELSE coalesce(version, model) END AS release_info
    FROM lc_parts
),
lc_editions AS (
    SELECT cycle || '-w' AS cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, 'Workstation' AS os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition = 'Standard'
    UNION ALL
    SELECT cycle || '-e' AS cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, 'Enterprise' AS os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition = 'Standard'
    UNION ALL
    SELECT cycle || '-s' AS cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, 'Standard' AS os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition = 'Standard'
    UNION ALL
    SELECT cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition <> 'Standard'
),
lifecycle AS (
    SELECT cycle || '-ltsc' AS cycle, is_server, release_date, eol_date, os_build, link, true AS os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_editions WHERE is_server AND os_is_lts
    UNION ALL
    SELECT cycle, is_server, release_date, eol_date, os_build, link, false AS os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_editions WHERE is_server AND os_is_lts
    UNION ALL
    SELECT cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_editions WHERE NOT coalesce(is_server AND os_is_lts, false)
),
mart AS (
    SELECT d.uid, coalesce(l.eol_date <= DATE '2026-12-01', true) AS is_eol
    FROM devices d LEFT JOIN lifecycle l ON d.os_build = l.os_build AND d.is_server = l.is_server AND d.release_info = l.release_info
       AND d.os_release_edition = l.os_release_edition AND d.os_is_lts = l.os_is_lts
),
raw_patch AS (
    SELECT DISTINCT ON (id) * FROM rmm_activity_logs WHERE category = 'patch'
), n AS (
    SELECT id,
           CASE WHEN date >= -62135596800 AND date < 253402300800
                THEN make_timestamp(CAST(round(date * 1000) AS BIGINT) * 1000) END AS date,
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS j
    FROM raw_patch
), p AS (
    SELECT id, date,
           CASE WHEN json_type(j, '$."site.name"') = 'VARCHAR' THEN json_extract_string(j, '$."site.name"') END AS site_name,
           NULLIF(upper(replace(CASE WHEN json_type(j, '$."device.hostname"') = 'VARCHAR' THEN json_extract_string(j, '$."device.hostname"') END, 'ß', 'ss')), '') AS device_hostname,
           CASE WHEN json_type(j, '$."device.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."device.uid"') END AS device_uid,
           CASE WHEN json_type(j, '$."patch_activity.success"') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$."patch_activity.success"') AS BOOLEAN) END AS patch_activity_success,
           CASE WHEN json_type(j, '$."patch_update.title"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.title"') END AS title,
           CASE WHEN json_type(j, '$."patch_activity.result"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.result"') END AS result,
           CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END AS s,
           CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END AS e
    FROM n
), patch_rows AS (
    SELECT id, date, site_name, device_hostname, device_uid, patch_activity_success,
           CASE WHEN regexp_matches(title, '([^''(]+)\s') THEN regexp_extract(title, '([^''(]+)\s', 1) END AS patch_activity_patch_title,
           CASE WHEN regexp_matches(title, '.*\((KB\d+)\)') THEN regexp_extract(title, '.*\((KB\d+)\)', 1) END AS patch_activity_kb_id,
           CASE WHEN regexp_matches(result, 'HResult\s+:\s(0x\w+)') THEN regexp_extract(result, 'HResult\s+:\s(0x\w+)', 1) END AS patch_activity_hresult,
           CASE WHEN regexp_matches(result, 'Message Text\s+:\s([^\n]*)') THEN regexp_extract(result, 'Message Text\s+:\s([^\n]*)', 1) END AS patch_activity_message_text,
           CASE WHEN s >= -62135596800000 AND s < 253402300800000 AND e >= -62135596800000 AND e < 253402300800000
                THEN sign(e - s) * ((abs(e - s) + 3) // 6) / 10000.0 END AS install_minutes
    FROM p
), profile AS (
    SELECT DISTINCT uid, hostname, site_name AS client, operating_system, patch_status_percentage,
           no_audit_last_30_days, offline_last_30_days, no_reboot_last_30_days
    FROM devices
), alerts AS (
    SELECT alertSourceInfo.deviceUid AS uid, count(DISTINCT alertUid) AS alerts,
           count(DISTINCT CASE WHEN alertUid NOT IN (SELECT alertUid FROM rmm_alerts WHERE feed = 'resolved')
                               THEN alertUid END) AS open_alerts,
           max(CASE WHEN "timestamp" >= -62135596800000 AND "timestamp" < 253402300800000 THEN make_timestamp("timestamp" * 1000) END) AS last_alert
    FROM rmm_alerts GROUP BY ALL
), patches AS (
    SELECT device_uid AS uid, count(*) AS patch_attempts, count(*) FILTER (NOT patch_activity_success) AS patch_failures,
           max(date) FILTER (patch_activity_success) AS last_patch_success
    FROM patch_rows WHERE patch_activity_success IS NOT NULL GROUP BY ALL
)
SELECT p.*, coalesce(uid IN (SELECT uid FROM mart WHERE is_eol), false) AS is_eol,
       coalesce(alerts, 0) AS alerts, coalesce(open_alerts, 0) AS open_alerts, last_alert,
       coalesce(patch_attempts, 0) AS patch_attempts, coalesce(patch_failures, 0) AS patch_failures, last_patch_success
FROM profile p LEFT JOIN alerts USING (uid) LEFT JOIN patches USING (uid)

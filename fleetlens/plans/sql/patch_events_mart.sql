-- Patch logs of the 3-day window with their device and every support row of the same build,
-- numbered by activity id (ties by the support row's server flag and cycle).
WITH n AS (
    SELECT id,
           lower(NULLIF(entity, '')) AS entity,
           category,
           action,
           CASE WHEN date >= -62135596800 AND date < 253402300800
                THEN make_timestamp(CAST(round(date * 1000) AS BIGINT) * 1000) END AS date,
           site.id AS site_id,
           deviceId AS device_id,
           upper(replace(NULLIF(hostname, ''), 'ß', 'ss')) AS hostname,
           "user",
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS j,
           hasStdOut AS has_std_out,
           hasStdErr AS has_std_err
    FROM rmm_activity_logs
), f AS (
    SELECT id, CASE WHEN json_type(j, '$.entity') = 'VARCHAR' THEN json_extract_string(j, '$.entity') END AS entity, category, action, date, site_id,
           CASE WHEN json_type(j, '$."site.name"') = 'VARCHAR' THEN json_extract_string(j, '$."site.name"') END AS site_name,
           device_id, hostname, "user", has_std_out, has_std_err,
           NULLIF(upper(replace(CASE WHEN json_type(j, '$."device.hostname"') = 'VARCHAR' THEN json_extract_string(j, '$."device.hostname"') END, 'ß', 'ss')), '') AS device_hostname,
           CASE WHEN json_type(j, '$."device.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."device.uid"') END AS device_uid,
           CASE WHEN json_type(j, '$."event.action"') = 'VARCHAR' THEN json_extract_string(j, '$."event.action"') END AS event_action,
           CASE WHEN json_type(j, '$."event.category"') = 'VARCHAR' THEN json_extract_string(j, '$."event.category"') END AS event_category,
           CASE WHEN json_type(j, '$."patch_activity.action"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.action"') END AS patch_activity_action,
           CASE WHEN json_type(j, '$."patch_activity.from_cache"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."patch_activity.from_cache"') AS BOOLEAN) END AS patch_activity_from_cache,
           CASE WHEN CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END * 1000) END AS patch_activity_patch_install_end,
           CASE WHEN CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END * 1000) END AS patch_activity_patch_install_start,
           CASE WHEN json_type(j, '$."patch_activity.patch_uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.patch_uid"') END AS patch_activity_patch_uid,
           CASE WHEN json_type(j, '$."patch_activity.policy_uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.policy_uid"') END AS patch_activity_policy_uid,
           CASE WHEN CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END * 1000) END AS patch_activity_run_date,
           CASE WHEN json_type(j, '$."patch_activity.success"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."patch_activity.success"') AS BOOLEAN) END AS patch_activity_success,
           CASE WHEN CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END * 1000) END AS patch_update_end_date,
           CASE WHEN json_type(j, '$."patch_update.id"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.id"') END AS patch_update_id,
           CASE WHEN CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END * 1000) END AS patch_update_start_date,
           CASE WHEN json_type(j, '$."patch_update.title"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.title"') END AS patch_update_title,
           CASE WHEN json_type(j, '$."patch_update.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.uid"') END AS patch_update_uid,
           CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN json_extract_string(j, '$.uid') END AS uid,
           CASE WHEN json_type(j, '$."source.forwarded_ip"') = 'VARCHAR' THEN json_extract_string(j, '$."source.forwarded_ip"') END AS source_forwarded_ip,
           CASE WHEN json_type(j, '$."patch_activity.info"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.info"') END AS info,
           CASE WHEN json_type(j, '$."patch_activity.result"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.result"') END AS result
    FROM n
), staged AS (
    SELECT * EXCLUDE (info, result),
           CASE WHEN info IS NULL OR info = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(info, chr(10)) END AS patch_activity_info,
           CASE WHEN regexp_matches(result, 'HResult\s+:\s(0x\w+)') THEN regexp_extract(result, 'HResult\s+:\s(0x\w+)', 1) END AS patch_activity_hresult,
           CASE WHEN regexp_matches(result, 'Update Source\s+:\s(\w+)') THEN regexp_extract(result, 'Update Source\s+:\s(\w+)', 1) END AS patch_activity_update_source,
           CASE WHEN regexp_matches(result, 'Message Text\s+:\s([^\n]*)') THEN regexp_extract(result, 'Message Text\s+:\s([^\n]*)', 1) END AS patch_activity_message_text,
           CASE WHEN regexp_matches(patch_update_title, '([^''(]+)\s') THEN regexp_extract(patch_update_title, '([^''(]+)\s', 1) END AS patch_activity_patch_title,
           CASE WHEN regexp_matches(patch_update_title, '.*\((KB\d+)\)') THEN regexp_extract(patch_update_title, '.*\((KB\d+)\)', 1) END AS patch_activity_kb_id
    FROM f
),
dev_raw AS (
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
logs AS (
    SELECT * FROM staged
    WHERE category = 'patch' AND date >= TIMESTAMP '2026-11-28 00:00:00' AND date < TIMESTAMP '2026-12-01 00:00:00'
), mart AS (
    SELECT ROW_NUMBER() OVER (ORDER BY p.id, l.is_server, l.cycle) AS "id",
           p.id AS "Activity ID", p.action AS "Activity Action", p.date AS "Activity Date",
           p.site_name AS "Client", p.device_uid AS "Device UID", p.device_hostname AS "Hostname",
           d.os_name AS "OS", d.os_type AS "OS Type", d.os_build AS "OS Build Version",
           l.eol_date AS "OS EOL Date", coalesce(l.eol_date <= DATE '2026-12-01', false) AS "Is EOL",
           l.os_is_lts AS "OS is LTS", d.local_timezone AS "Local Timezone", d.last_reboot AS "Last Reboot",
           d."type" AS "Device Type", d.creation_date AS "Device Creation Date",
           d.patch_status AS "Patch Status", d.patch_status_percentage AS "Patch Status Percentage",
           d.patches_approved_pending AS "Patches Approved Pending",
           p.patch_activity_patch_title AS "Patch Title", p.source_forwarded_ip AS "Source IP",
           p.patch_activity_hresult AS "HResult", p.patch_activity_kb_id AS "Patch KB",
           p.patch_activity_action AS "Patch Activity Action",
           p.patch_activity_success AS "Patch Successful",
           sign(epoch_ms(p.patch_activity_patch_install_end) - epoch_ms(p.patch_activity_patch_install_start))
               * ((abs(epoch_ms(p.patch_activity_patch_install_end) - epoch_ms(p.patch_activity_patch_install_start)) + 3) // 6)
               / 10000.0
               AS "Patch Install Time (in minutes)",
           d.last_audit_date AS "Last Audit Date", d.no_audit_last_30_days AS "No Audit Last 30 Days",
           d.offline_last_30_days AS "Offline Last 30 Days", d.no_reboot_last_30_days AS "No Reboot Last 30 Days"
    FROM logs p
    JOIN devices d ON p.device_uid = d.uid
    JOIN lifecycle l ON d.os_build = l.os_build
)
SELECT * FROM mart

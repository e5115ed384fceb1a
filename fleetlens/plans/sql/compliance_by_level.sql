-- Patch and staleness compliance at every level of client, OS and edition.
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
), facts AS (
    SELECT site_name AS client, os_name, os_release_edition, uid, patch_status_percentage,
           CASE WHEN patches_approved_pending > 0 THEN uid END AS pending_uid,
           CASE WHEN no_audit_last_30_days + offline_last_30_days + no_reboot_last_30_days > 0 THEN uid END AS stale_uid
    FROM devices
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(client) = 0 THEN 'client' END,
                                 CASE WHEN grouping(os_name) = 0 THEN 'os_name' END,
                                 CASE WHEN grouping(os_release_edition) = 0 THEN 'os_release_edition' END), ''), 'fleet') AS level,
       client, os_name, os_release_edition, count(DISTINCT uid) AS devices, count(DISTINCT pending_uid) AS pending_devices,
       count(DISTINCT stale_uid) AS stale_devices, avg(patch_status_percentage) AS avg_patch_status_percentage
FROM facts GROUP BY CUBE (client, os_name, os_release_edition)

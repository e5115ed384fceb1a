-- Device records flattened (hostname, dates, type, antivirus, patch counts, user fields).
WITH n AS (
    SELECT "id" AS id,
           "uid" AS uid,
           "siteId" AS site_id,
           "siteUid" AS site_uid,
           "siteName" AS site_name,
           upper(replace(hostname, 'ß', 'ss')) AS hostname,
           "intIpAddress" AS int_ip_address,
           "extIpAddress" AS ext_ip_address,
           "operatingSystem" AS operating_system,
           "lastLoggedInUser" AS last_logged_in_user,
           "domain" AS domain,
           "cagVersion" AS cag_version,
           "displayVersion" AS display_version,
           "description" AS description,
           "a64Bit" AS a_64_bit,
           "rebootRequired" AS reboot_required,
           "online" AS online,
           "suspended" AS suspended,
           "deleted" AS deleted,
           CASE WHEN lastSeen >= -62135596800000 AND lastSeen < 253402300800000 THEN make_timestamp(lastSeen * 1000) END AS last_seen,
           CASE WHEN lastReboot >= -62135596800000 AND lastReboot < 253402300800000 THEN make_timestamp(lastReboot * 1000) END AS last_reboot,
           CASE WHEN lastAuditDate >= -62135596800000 AND lastAuditDate < 253402300800000 THEN make_timestamp(lastAuditDate * 1000) END AS last_audit_date,
           CASE WHEN creationDate >= -62135596800000 AND creationDate < 253402300800000 THEN make_timestamp(creationDate * 1000) END AS creation_date,
           "portalUrl" AS portal_url,
           "deviceClass" AS device_class,
           "snmpEnabled" AS snmp_enabled,
           "softwareStatus" AS software_status,
           "webRemoteUrl" AS web_remote_url,
           "warrantyDate" AS warranty_date,
           deviceType.category AS category,
           deviceType."type" AS "type",
           coalesce(contains(lower(deviceType.category), 'server'), false) AS is_server,
           antivirus.antivirusProduct AS antivirus_product,
           CASE WHEN antivirus.antivirusStatus IS NULL OR antivirus.antivirusStatus = '' THEN NULL ELSE trim(regexp_replace(antivirus.antivirusStatus, '([A-Z])', ' \1', 'g')) END AS antivirus_status,
           CASE WHEN patchManagement.patchStatus IS NULL OR patchManagement.patchStatus = '' THEN NULL ELSE trim(regexp_replace(patchManagement.patchStatus, '([A-Z])', ' \1', 'g')) END AS patch_status,
           patchManagement.patchesApprovedPending AS patches_approved_pending,
           patchManagement.patchesNotApproved AS patches_not_approved,
           patchManagement.patchesInstalled AS patches_installed,
           CASE WHEN online THEN TIMESTAMP '2026-12-01 00:00:00' ELSE CASE WHEN lastSeen >= -62135596800000 AND lastSeen < 253402300800000 THEN make_timestamp(lastSeen * 1000) END END AS adjusted_last_seen,
           udf.udf1 AS udf1,
           udf.udf2 AS udf2,
           udf.udf3 AS udf3,
           udf.udf4 AS udf4,
           udf.udf5 AS udf5,
           udf.udf6 AS udf6,
           udf.udf7 AS udf7,
           udf.udf8 AS udf8,
           udf.udf9 AS udf9,
           udf.udf10 AS udf10,
           udf.udf11 AS udf11,
           udf.udf12 AS udf12,
           udf.udf13 AS udf13,
           udf.udf14 AS udf14,
           udf.udf15 AS udf15,
           udf.udf16 AS udf16,
           udf.udf17 AS udf17,
           udf.udf18 AS udf18,
           udf.udf19 AS udf19,
           udf.udf20 AS udf20,
           udf.udf21 AS udf21,
           udf.udf22 AS udf22,
           udf.udf23 AS udf23,
           udf.udf24 AS udf24,
           udf.udf25 AS udf25,
           udf.udf26 AS udf26,
           udf.udf27 AS udf27,
           udf.udf28 AS udf28,
           udf.udf29 AS udf29,
           udf.udf30 AS udf30,
           udf.udf10 AS local_timezone
    FROM rmm_devices
)
SELECT * FROM n

-- Flattened devices with whole-cell 'null' and '' read as NULL.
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
SELECT "id",
       CASE WHEN "uid" IN ('', 'null') THEN NULL ELSE "uid" END AS "uid",
       "site_id",
       CASE WHEN "site_uid" IN ('', 'null') THEN NULL ELSE "site_uid" END AS "site_uid",
       CASE WHEN "site_name" IN ('', 'null') THEN NULL ELSE "site_name" END AS "site_name",
       CASE WHEN "hostname" IN ('', 'null') THEN NULL ELSE "hostname" END AS "hostname",
       CASE WHEN "int_ip_address" IN ('', 'null') THEN NULL ELSE "int_ip_address" END AS "int_ip_address",
       CASE WHEN "ext_ip_address" IN ('', 'null') THEN NULL ELSE "ext_ip_address" END AS "ext_ip_address",
       CASE WHEN "operating_system" IN ('', 'null') THEN NULL ELSE "operating_system" END AS "operating_system",
       CASE WHEN "last_logged_in_user" IN ('', 'null') THEN NULL ELSE "last_logged_in_user" END AS "last_logged_in_user",
       CASE WHEN "domain" IN ('', 'null') THEN NULL ELSE "domain" END AS "domain",
       CASE WHEN "cag_version" IN ('', 'null') THEN NULL ELSE "cag_version" END AS "cag_version",
       CASE WHEN "display_version" IN ('', 'null') THEN NULL ELSE "display_version" END AS "display_version",
       CASE WHEN "description" IN ('', 'null') THEN NULL ELSE "description" END AS "description",
       "a_64_bit",
       "reboot_required",
       "online",
       "suspended",
       "deleted",
       "last_seen",
       "last_reboot",
       "last_audit_date",
       "creation_date",
       CASE WHEN "portal_url" IN ('', 'null') THEN NULL ELSE "portal_url" END AS "portal_url",
       CASE WHEN "device_class" IN ('', 'null') THEN NULL ELSE "device_class" END AS "device_class",
       "snmp_enabled",
       CASE WHEN "software_status" IN ('', 'null') THEN NULL ELSE "software_status" END AS "software_status",
       CASE WHEN "web_remote_url" IN ('', 'null') THEN NULL ELSE "web_remote_url" END AS "web_remote_url",
       CASE WHEN "warranty_date" IN ('', 'null') THEN NULL ELSE "warranty_date" END AS "warranty_date",
       CASE WHEN "category" IN ('', 'null') THEN NULL ELSE "category" END AS "category",
       CASE WHEN "type" IN ('', 'null') THEN NULL ELSE "type" END AS "type",
       "is_server",
       CASE WHEN "antivirus_product" IN ('', 'null') THEN NULL ELSE "antivirus_product" END AS "antivirus_product",
       CASE WHEN "antivirus_status" IN ('', 'null') THEN NULL ELSE "antivirus_status" END AS "antivirus_status",
       CASE WHEN "patch_status" IN ('', 'null') THEN NULL ELSE "patch_status" END AS "patch_status",
       "patches_approved_pending",
       "patches_not_approved",
       "patches_installed",
       "adjusted_last_seen",
       CASE WHEN "udf1" IN ('', 'null') THEN NULL ELSE "udf1" END AS "udf1",
       CASE WHEN "udf2" IN ('', 'null') THEN NULL ELSE "udf2" END AS "udf2",
       CASE WHEN "udf3" IN ('', 'null') THEN NULL ELSE "udf3" END AS "udf3",
       CASE WHEN "udf4" IN ('', 'null') THEN NULL ELSE "udf4" END AS "udf4",
       CASE WHEN "udf5" IN ('', 'null') THEN NULL ELSE "udf5" END AS "udf5",
       CASE WHEN "udf6" IN ('', 'null') THEN NULL ELSE "udf6" END AS "udf6",
       CASE WHEN "udf7" IN ('', 'null') THEN NULL ELSE "udf7" END AS "udf7",
       CASE WHEN "udf8" IN ('', 'null') THEN NULL ELSE "udf8" END AS "udf8",
       CASE WHEN "udf9" IN ('', 'null') THEN NULL ELSE "udf9" END AS "udf9",
       CASE WHEN "udf10" IN ('', 'null') THEN NULL ELSE "udf10" END AS "udf10",
       CASE WHEN "udf11" IN ('', 'null') THEN NULL ELSE "udf11" END AS "udf11",
       CASE WHEN "udf12" IN ('', 'null') THEN NULL ELSE "udf12" END AS "udf12",
       CASE WHEN "udf13" IN ('', 'null') THEN NULL ELSE "udf13" END AS "udf13",
       CASE WHEN "udf14" IN ('', 'null') THEN NULL ELSE "udf14" END AS "udf14",
       CASE WHEN "udf15" IN ('', 'null') THEN NULL ELSE "udf15" END AS "udf15",
       CASE WHEN "udf16" IN ('', 'null') THEN NULL ELSE "udf16" END AS "udf16",
       CASE WHEN "udf17" IN ('', 'null') THEN NULL ELSE "udf17" END AS "udf17",
       CASE WHEN "udf18" IN ('', 'null') THEN NULL ELSE "udf18" END AS "udf18",
       CASE WHEN "udf19" IN ('', 'null') THEN NULL ELSE "udf19" END AS "udf19",
       CASE WHEN "udf20" IN ('', 'null') THEN NULL ELSE "udf20" END AS "udf20",
       CASE WHEN "udf21" IN ('', 'null') THEN NULL ELSE "udf21" END AS "udf21",
       CASE WHEN "udf22" IN ('', 'null') THEN NULL ELSE "udf22" END AS "udf22",
       CASE WHEN "udf23" IN ('', 'null') THEN NULL ELSE "udf23" END AS "udf23",
       CASE WHEN "udf24" IN ('', 'null') THEN NULL ELSE "udf24" END AS "udf24",
       CASE WHEN "udf25" IN ('', 'null') THEN NULL ELSE "udf25" END AS "udf25",
       CASE WHEN "udf26" IN ('', 'null') THEN NULL ELSE "udf26" END AS "udf26",
       CASE WHEN "udf27" IN ('', 'null') THEN NULL ELSE "udf27" END AS "udf27",
       CASE WHEN "udf28" IN ('', 'null') THEN NULL ELSE "udf28" END AS "udf28",
       CASE WHEN "udf29" IN ('', 'null') THEN NULL ELSE "udf29" END AS "udf29",
       CASE WHEN "udf30" IN ('', 'null') THEN NULL ELSE "udf30" END AS "udf30",
       CASE WHEN "local_timezone" IN ('', 'null') THEN NULL ELSE "local_timezone" END AS "local_timezone"
FROM n

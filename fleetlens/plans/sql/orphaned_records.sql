-- Values that point to a site or device that is not listed.
SELECT 'rmm_variables.siteUid' AS reference, CAST(siteUid AS VARCHAR) AS missing_key, count(DISTINCT id) AS records
FROM rmm_variables WHERE siteUid NOT IN (SELECT uid FROM rmm_sites) GROUP BY ALL
UNION ALL
SELECT 'rmm_devices.siteUid' AS reference, CAST(siteUid AS VARCHAR) AS missing_key, count(DISTINCT id) AS records
FROM rmm_devices WHERE siteUid NOT IN (SELECT uid FROM rmm_sites) GROUP BY ALL
UNION ALL
SELECT 'rmm_alerts.alertSourceInfo.siteUid' AS reference, CAST(alertSourceInfo.siteUid AS VARCHAR) AS missing_key, count(DISTINCT alertUid) AS records
FROM rmm_alerts WHERE alertSourceInfo.siteUid NOT IN (SELECT uid FROM rmm_sites) GROUP BY ALL
UNION ALL
SELECT 'rmm_activity_logs.site.id' AS reference, CAST(site.id AS VARCHAR) AS missing_key, count(DISTINCT id) AS records
FROM rmm_activity_logs WHERE site.id NOT IN (SELECT id FROM rmm_sites) GROUP BY ALL
UNION ALL
SELECT 'rmm_alerts.alertSourceInfo.deviceUid' AS reference, CAST(alertSourceInfo.deviceUid AS VARCHAR) AS missing_key, count(DISTINCT alertUid) AS records
FROM rmm_alerts WHERE alertSourceInfo.deviceUid NOT IN (SELECT uid FROM rmm_devices) GROUP BY ALL
UNION ALL
SELECT 'rmm_activity_logs.deviceId' AS reference, CAST(deviceId AS VARCHAR) AS missing_key, count(DISTINCT id) AS records
FROM rmm_activity_logs WHERE deviceId NOT IN (SELECT id FROM rmm_devices) GROUP BY ALL

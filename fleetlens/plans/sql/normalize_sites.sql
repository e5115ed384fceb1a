-- Sites with proxy settings and device counts flattened; passwords masked.
SELECT id, uid, accountUid AS account_uid, name, description, notes, onDemand AS on_demand,
       splashtopAutoInstall AS splashtop_auto_install, proxySettings.host AS proxy_settings_host,
       CASE WHEN length(proxySettings."password") > 0 THEN '*****' END AS proxy_settings_password,
       proxySettings."type" AS proxy_settings_type, proxySettings.port AS proxy_settings_port,
       proxySettings.username AS proxy_settings_username,
       devicesStatus.numberOfDevices AS num_of_total_devices,
       devicesStatus.numberOfOnlineDevices AS number_of_online_devices,
       devicesStatus.numberOfOfflineDevices AS number_of_offline_devices,
       autotaskCompanyName AS autotask_company_name, autotaskCompanyId AS autotask_company_id,
       portalUrl AS portal_url
FROM rmm_sites

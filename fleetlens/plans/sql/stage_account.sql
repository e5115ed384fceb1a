-- The staged account with lineage (run 2026-12-01 00:00:00).
SELECT *, 'rmm' AS "_SOURCE_PRODUCT", 'account' AS "_SOURCE_SUBJECT", 'api' AS "_SOURCE_ORIGIN", '2026-12-01 00:00:00' AS "_UTC_EXTRACTION_DATETIME" FROM (
SELECT id, uid, name, currency, descriptor.bilingEmail AS billing_email, descriptor.deviceLimit AS device_limit,
       descriptor.timeZone AS time_zone, devicesStatus.numberOfDevices AS number_of_devices,
       devicesStatus.numberOfOnlineDevices AS number_of_online_devices,
       devicesStatus.numberOfOfflineDevices AS number_of_offline_devices,
       devicesStatus.numberOfOnDemandDevices AS number_of_on_demand_devices,
       devicesStatus.numberOfManagedDevices AS number_of_managed_devices
FROM rmm_account

)

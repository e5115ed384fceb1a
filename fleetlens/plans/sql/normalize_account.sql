-- The account record with its nested fields flattened.
SELECT id, uid, name, currency, descriptor.bilingEmail AS billing_email, descriptor.deviceLimit AS device_limit,
       descriptor.timeZone AS time_zone, devicesStatus.numberOfDevices AS number_of_devices,
       devicesStatus.numberOfOnlineDevices AS number_of_online_devices,
       devicesStatus.numberOfOfflineDevices AS number_of_offline_devices,
       devicesStatus.numberOfOnDemandDevices AS number_of_on_demand_devices,
       devicesStatus.numberOfManagedDevices AS number_of_managed_devices
FROM rmm_account

-- Server marker from the device category (any case), never NULL.
SELECT id, uid, deviceType.category AS category,
       coalesce(contains(lower(deviceType.category), 'server'), false) AS is_server
FROM rmm_devices

-- Hardware assets against managed devices, per client and device name.
WITH assets AS (
    SELECT nullif(AssignedTo, '') AS client, upper(replace(nullif(DeviceName, ''), 'ß', 'ss')) AS device_name,
           CASE WHEN regexp_full_match(Expires, '\d{4}-\d{2}-\d{2}') THEN try_cast(Expires AS DATE)
                WHEN regexp_full_match(Expires, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Expires, '%m/%d/%Y') AS DATE) END AS expires
    FROM asset_export
), devices AS (
    SELECT CASE WHEN siteName NOT IN ('', 'null') THEN siteName END AS client,
           CASE WHEN upper(hostname) NOT IN ('', 'null') THEN upper(replace(hostname, 'ß', 'ss')) END AS device_name, uid
    FROM rmm_devices
), pairs AS (
    SELECT client, device_name FROM assets UNION SELECT client, device_name FROM devices
)
SELECT client, device_name,
       (SELECT count(*) FROM assets a WHERE a.client IS NOT DISTINCT FROM p.client AND a.device_name IS NOT DISTINCT FROM p.device_name) AS assets,
       (SELECT count(DISTINCT uid) FROM devices d WHERE d.client IS NOT DISTINCT FROM p.client AND d.device_name IS NOT DISTINCT FROM p.device_name) AS devices,
       (SELECT max(expires) FROM assets a WHERE a.client IS NOT DISTINCT FROM p.client AND a.device_name IS NOT DISTINCT FROM p.device_name) AS warranty_end
FROM pairs p

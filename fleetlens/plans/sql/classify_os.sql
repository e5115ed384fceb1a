-- OS family, Windows edition and long-term-servicing flag; first match wins.
WITH d AS (
    SELECT id, uid,
           CASE WHEN operatingSystem IN ('', 'null') THEN NULL ELSE operatingSystem END AS os
    FROM rmm_devices
), l AS (
    SELECT *, lower(coalesce(os, '')) AS low FROM d
), t AS (
    SELECT *, CASE WHEN contains(low, 'windows') THEN 'Microsoft'
                   WHEN contains(low, 'linux') THEN 'Linux'
                   WHEN contains(low, 'mac') THEN 'MacOS'
                   ELSE 'Unknown' END AS os_type
    FROM l
)
SELECT id, uid, os AS operating_system, os_type,
       CASE WHEN os_type <> 'Microsoft' THEN NULL
            WHEN contains(low, ' pro') OR contains(low, ' home') OR contains(low, ' workstations')
                 OR contains(low, ' business') THEN 'Workstation'
            WHEN contains(low, 'enterprise') THEN 'Enterprise'
            WHEN contains(low, 'iot') THEN 'IoT'
            ELSE 'Standard' END AS os_release_edition,
       contains(low, ' lts') AS os_is_lts
FROM t

-- OS build, the name before it and the short release token.
WITH d AS (
    SELECT id, uid,
           CASE WHEN operatingSystem IN ('', 'null') THEN NULL ELSE operatingSystem END AS os
    FROM rmm_devices
)
SELECT id, uid, os AS operating_system,
       CASE WHEN regexp_matches(os, '(.*)\s\d+\.\d+\.\d+')
            THEN regexp_extract(os, '(.*)\s\d+\.\d+\.\d+', 1) END AS os_name,
       CASE WHEN regexp_matches(os, '.*\s(\d+\.\d+\.\d+)')
            THEN regexp_extract(os, '.*\s(\d+\.\d+\.\d+)', 1) END AS os_build,
       CASE WHEN regexp_matches(os, '^(?:\w{5,}\s)+([\dA-Z.]{1,4}\s?(?:R2)?)')
            THEN trim(regexp_extract(os, '^(?:\w{5,}\s)+([\dA-Z.]{1,4}\s?(?:R2)?)', 1), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS release_info
FROM d

-- Info text split at every LF, empty pieces kept; missing text gives [].
WITH n AS (
    SELECT id,
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
                     AND json_type(details, '$."patch_activity.info"') = 'VARCHAR'
                THEN json_extract_string(details, '$."patch_activity.info"') END AS info
    FROM rmm_activity_logs
)
SELECT id,
       CASE WHEN info IS NULL OR info = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(info, chr(10)) END AS patch_activity_info
FROM n

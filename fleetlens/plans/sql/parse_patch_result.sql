-- Error code, update source and message of the installer result text.
WITH n AS (
    SELECT id,
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
                     AND json_type(details, '$."patch_activity.result"') = 'VARCHAR'
                THEN json_extract_string(details, '$."patch_activity.result"') END AS r
    FROM rmm_activity_logs
)
SELECT id,
       CASE WHEN regexp_matches(r, 'HResult\s+:\s(0x\w+)')
            THEN regexp_extract(r, 'HResult\s+:\s(0x\w+)', 1) END AS patch_activity_hresult,
       CASE WHEN regexp_matches(r, 'Update Source\s+:\s(\w+)')
            THEN regexp_extract(r, 'Update Source\s+:\s(\w+)', 1) END AS patch_activity_update_source,
       CASE WHEN regexp_matches(r, 'Message Text\s+:\s([^\n]*)')
            THEN regexp_extract(r, 'Message Text\s+:\s([^\n]*)', 1) END AS patch_activity_message_text
FROM n

-- Short title before the first quote or bracket, and the last (KBnnn).
WITH n AS (
    SELECT id,
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
                     AND json_type(details, '$."patch_update.title"') = 'VARCHAR'
                THEN json_extract_string(details, '$."patch_update.title"') END AS t
    FROM rmm_activity_logs
)
SELECT id,
       CASE WHEN regexp_matches(t, '([^''(]+)\s')
            THEN regexp_extract(t, '([^''(]+)\s', 1) END AS patch_activity_patch_title,
       CASE WHEN regexp_matches(t, '.*\((KB\d+)\)')
            THEN regexp_extract(t, '.*\((KB\d+)\)', 1) END AS patch_activity_kb_id
FROM n

-- Quoted words of a script alert's compact samples JSON, without the keys status and alert.
WITH a AS (
    SELECT alertUid AS alert_uid, feed, page_no, page_pos, alertContext AS ctx,
           alertSourceInfo.siteName AS client,
           CASE WHEN json_valid(alertContext) AND json_type(alertContext) = 'OBJECT' THEN alertContext END AS j
    FROM rmm_alerts
), c AS (
    SELECT *,
           CASE WHEN json_type(j, '$."@class"') IS NOT NULL AND json_type(j, '$."@class"') <> 'NULL' THEN json_extract_string(j, '$."@class"') END AS cls,
           CASE WHEN json_type(j, '$.diskName') IS NOT NULL AND json_type(j, '$.diskName') <> 'NULL' THEN json_extract_string(j, '$.diskName') END AS disk_name,
           CASE WHEN json_type(j, '$.totalVolume') IS NOT NULL AND json_type(j, '$.totalVolume') <> 'NULL' THEN json_extract_string(j, '$.totalVolume') END AS total_volume,
           CASE WHEN json_type(j, '$.freeSpace') IS NOT NULL AND json_type(j, '$.freeSpace') <> 'NULL' THEN json_extract_string(j, '$.freeSpace') END AS free_space,
           CASE WHEN json_type(j, '$.percentage') IS NOT NULL AND json_type(j, '$.percentage') <> 'NULL' THEN json_extract_string(j, '$.percentage') END AS percentage,
           CASE WHEN json_type(j, '$.type') IS NOT NULL AND json_type(j, '$.type') <> 'NULL' THEN json_extract_string(j, '$.type') END AS ctx_type,
           CASE WHEN json_type(j, '$.serviceName') IS NOT NULL AND json_type(j, '$.serviceName') <> 'NULL' THEN json_extract_string(j, '$.serviceName') END AS service_name,
           CASE WHEN json_type(j, '$.status') IS NOT NULL AND json_type(j, '$.status') <> 'NULL' THEN json_extract_string(j, '$.status') END AS status,
           CASE WHEN json_type(j, '$.lastTriggered') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.lastTriggered') AS BIGINT) END AS last_triggered,
           CASE WHEN json_type(j, '$.samples') IS NOT NULL AND json_type(j, '$.samples') <> 'NULL'
                THEN CAST(json_extract(j, '$.samples') AS VARCHAR) END AS samples_text,
           CASE WHEN json_type(j, '$.samples') = 'OBJECT' THEN json_extract(j, '$.samples') END AS s
    FROM a
), x AS (
    SELECT *,
           json_extract_string(s, '$.Status') AS s_status_cap,
           json_extract_string(s, '$.STATUS') AS s_status_upper,
           json_extract_string(s, '$.status') AS s_status,
           json_extract_string(s, '$.alert') AS s_alert,
           json_extract_string(s, '$.Alert') AS s_alert_cap,
           replace(replace(lower(service_name), 'service', ''), ' ', '') AS squeezed
    FROM c
)
SELECT alert_uid, feed, page_no, page_pos,
       CASE WHEN cls = 'comp_script_ctx' AND s IS NOT NULL THEN
           array_to_string(
               list_transform(
                   list_filter(regexp_extract_all(CAST(s AS VARCHAR), '["'']([\w.\s\-,]+)["'']', 1),
                               lambda p: p NOT IN ('status', 'alert')),
                   lambda p: trim(lower(p), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
               ' - ')
       END AS status_text
FROM x

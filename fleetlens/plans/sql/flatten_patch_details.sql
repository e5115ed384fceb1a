-- Details JSON as typed columns; keys of another JSON type, and bad JSON, give NULL.
WITH n AS (
    SELECT id,
           category,
           action,
           CASE WHEN date >= -62135596800 AND date < 253402300800
                THEN make_timestamp(CAST(round(date * 1000) AS BIGINT) * 1000) END AS date,
           site.id AS site_id,
           deviceId AS device_id,
           upper(replace(NULLIF(hostname, ''), 'ß', 'ss')) AS hostname,
           "user",
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS j,
           hasStdOut AS has_std_out,
           hasStdErr AS has_std_err
    FROM rmm_activity_logs
), f AS (
    SELECT *,
        CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END AS e_end,
        CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END AS e_start,
        CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END AS e_run,
        CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END AS e_uend,
        CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END AS e_ustart
    FROM n
)
SELECT id,
       CASE WHEN json_type(j, '$.entity') = 'VARCHAR' THEN json_extract_string(j, '$.entity') END AS entity,
       category, action, date, site_id,
       CASE WHEN json_type(j, '$."site.name"') = 'VARCHAR' THEN json_extract_string(j, '$."site.name"') END AS site_name,
       device_id, hostname, "user", has_std_out, has_std_err,
       NULLIF(upper(replace(CASE WHEN json_type(j, '$."device.hostname"') = 'VARCHAR'
                         THEN json_extract_string(j, '$."device.hostname"') END, 'ß', 'ss')), '') AS device_hostname,
       CASE WHEN json_type(j, '$."device.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."device.uid"') END AS device_uid,
       CASE WHEN json_type(j, '$."event.action"') = 'VARCHAR' THEN json_extract_string(j, '$."event.action"') END AS event_action,
       CASE WHEN json_type(j, '$."event.category"') = 'VARCHAR' THEN json_extract_string(j, '$."event.category"') END AS event_category,
       CASE WHEN json_type(j, '$."patch_activity.action"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.action"') END AS patch_activity_action,
       CASE WHEN json_type(j, '$."patch_activity.from_cache"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."patch_activity.from_cache"') AS BOOLEAN) END AS patch_activity_from_cache,
       CASE WHEN e_end >= -62135596800000 AND e_end < 253402300800000 THEN make_timestamp(e_end * 1000) END AS patch_activity_patch_install_end,
       CASE WHEN e_start >= -62135596800000 AND e_start < 253402300800000 THEN make_timestamp(e_start * 1000) END AS patch_activity_patch_install_start,
       CASE WHEN json_type(j, '$."patch_activity.patch_uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.patch_uid"') END AS patch_activity_patch_uid,
       CASE WHEN json_type(j, '$."patch_activity.policy_uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.policy_uid"') END AS patch_activity_policy_uid,
       CASE WHEN e_run >= -62135596800000 AND e_run < 253402300800000 THEN make_timestamp(e_run * 1000) END AS patch_activity_run_date,
       CASE WHEN json_type(j, '$."patch_activity.success"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."patch_activity.success"') AS BOOLEAN) END AS patch_activity_success,
       CASE WHEN e_uend >= -62135596800000 AND e_uend < 253402300800000 THEN make_timestamp(e_uend * 1000) END AS patch_update_end_date,
       CASE WHEN json_type(j, '$."patch_update.id"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.id"') END AS patch_update_id,
       CASE WHEN e_ustart >= -62135596800000 AND e_ustart < 253402300800000 THEN make_timestamp(e_ustart * 1000) END AS patch_update_start_date,
       CASE WHEN json_type(j, '$."patch_update.title"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.title"') END AS patch_update_title,
       CASE WHEN json_type(j, '$."patch_update.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.uid"') END AS patch_update_uid,
       CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN json_extract_string(j, '$.uid') END AS uid,
       CASE WHEN json_type(j, '$."source.forwarded_ip"') = 'VARCHAR' THEN json_extract_string(j, '$."source.forwarded_ip"') END AS source_forwarded_ip
FROM f

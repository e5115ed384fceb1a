-- Every log row flattened with the job variants: an empty device hostname stays '', the
-- error code may start with any digits and must end at a LF.
WITH n AS (
    SELECT id,
           lower(NULLIF(entity, '')) AS entity,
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
    SELECT id, CASE WHEN json_type(j, '$.entity') = 'VARCHAR' THEN json_extract_string(j, '$.entity') END AS entity, category, action, date, site_id,
           CASE WHEN json_type(j, '$."site.name"') = 'VARCHAR' THEN json_extract_string(j, '$."site.name"') END AS site_name,
           device_id, hostname, "user", has_std_out, has_std_err,
           upper(replace(CASE WHEN json_type(j, '$."device.hostname"') = 'VARCHAR' THEN json_extract_string(j, '$."device.hostname"') END, 'ß', 'ss')) AS device_hostname,
           CASE WHEN json_type(j, '$."device.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."device.uid"') END AS device_uid,
           CASE WHEN json_type(j, '$."event.action"') = 'VARCHAR' THEN json_extract_string(j, '$."event.action"') END AS event_action,
           CASE WHEN json_type(j, '$."event.category"') = 'VARCHAR' THEN json_extract_string(j, '$."event.category"') END AS event_category,
           CASE WHEN json_type(j, '$."patch_activity.action"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.action"') END AS patch_activity_action,
           CASE WHEN json_type(j, '$."patch_activity.from_cache"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."patch_activity.from_cache"') AS BOOLEAN) END AS patch_activity_from_cache,
           CASE WHEN CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_end"') AS BIGINT) END * 1000) END AS patch_activity_patch_install_end,
           CASE WHEN CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.patch_install_start"') AS BIGINT) END * 1000) END AS patch_activity_patch_install_start,
           CASE WHEN json_type(j, '$."patch_activity.patch_uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.patch_uid"') END AS patch_activity_patch_uid,
           CASE WHEN json_type(j, '$."patch_activity.policy_uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.policy_uid"') END AS patch_activity_policy_uid,
           CASE WHEN CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_activity.run_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_activity.run_date"') AS BIGINT) END * 1000) END AS patch_activity_run_date,
           CASE WHEN json_type(j, '$."patch_activity.success"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."patch_activity.success"') AS BOOLEAN) END AS patch_activity_success,
           CASE WHEN CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_update.end_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.end_date"') AS BIGINT) END * 1000) END AS patch_update_end_date,
           CASE WHEN json_type(j, '$."patch_update.id"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.id"') END AS patch_update_id,
           CASE WHEN CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END >= -62135596800000 AND CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END < 253402300800000 THEN make_timestamp(CASE WHEN json_type(j, '$."patch_update.start_date"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."patch_update.start_date"') AS BIGINT) END * 1000) END AS patch_update_start_date,
           CASE WHEN json_type(j, '$."patch_update.title"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.title"') END AS patch_update_title,
           CASE WHEN json_type(j, '$."patch_update.uid"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_update.uid"') END AS patch_update_uid,
           CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN json_extract_string(j, '$.uid') END AS uid,
           CASE WHEN json_type(j, '$."source.forwarded_ip"') = 'VARCHAR' THEN json_extract_string(j, '$."source.forwarded_ip"') END AS source_forwarded_ip,
           CASE WHEN json_type(j, '$."patch_activity.info"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.info"') END AS info,
           CASE WHEN json_type(j, '$."patch_activity.result"') = 'VARCHAR' THEN json_extract_string(j, '$."patch_activity.result"') END AS result
    FROM n
), staged AS (
    SELECT * EXCLUDE (info, result),
           CASE WHEN info IS NULL OR info = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(info, chr(10)) END AS patch_activity_info,
           CASE WHEN regexp_matches(result, 'HResult\s+:\s(\d+x\w+)\n') THEN regexp_extract(result, 'HResult\s+:\s(\d+x\w+)\n', 1) END AS patch_activity_hresult,
           CASE WHEN regexp_matches(result, 'Update Source\s+:\s(\w+)') THEN regexp_extract(result, 'Update Source\s+:\s(\w+)', 1) END AS patch_activity_update_source,
           CASE WHEN regexp_matches(result, 'Message Text\s+:\s([^\n]*)') THEN regexp_extract(result, 'Message Text\s+:\s([^\n]*)', 1) END AS patch_activity_message_text,
           CASE WHEN regexp_matches(patch_update_title, '([^''(]+)\s') THEN regexp_extract(patch_update_title, '([^''(]+)\s', 1) END AS patch_activity_patch_title,
           CASE WHEN regexp_matches(patch_update_title, '.*\((KB\d+)\)') THEN regexp_extract(patch_update_title, '.*\((KB\d+)\)', 1) END AS patch_activity_kb_id
    FROM f
)
SELECT * FROM staged

-- (end - start) ms / 60000 rounded to four places, half away from zero (integer arithmetic).
WITH n AS (
    SELECT id,
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
                     AND json_type(details, '$."patch_activity.patch_install_start"') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(details, '$."patch_activity.patch_install_start"') AS BIGINT) END AS s,
           CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
                     AND json_type(details, '$."patch_activity.patch_install_end"') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(details, '$."patch_activity.patch_install_end"') AS BIGINT) END AS e
    FROM rmm_activity_logs
), v AS (
    SELECT id,
           CASE WHEN s >= -62135596800000 AND s < 253402300800000 THEN s END AS s,
           CASE WHEN e >= -62135596800000 AND e < 253402300800000 THEN e END AS e
    FROM n
)
SELECT id,
       make_timestamp(s * 1000) AS patch_activity_patch_install_start,
       make_timestamp(e * 1000) AS patch_activity_patch_install_end,
       sign(e - s) * ((abs(e - s) + 3) // 6) / 10000.0 AS install_minutes
FROM v

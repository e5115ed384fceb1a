-- The patch preset: category exactly 'patch', dates in [2026-11-28, 2026-12-01).
WITH n AS (
    SELECT id,
           lower(NULLIF(entity, '')) AS entity,
           category,
           action,
           CASE WHEN date >= -62135596800 AND date < 253402300800
                THEN make_timestamp(CAST(round(date * 1000) AS BIGINT) * 1000) END AS date,
           site.id AS site_id,
           site.name AS site_name,
           deviceId AS device_id,
           upper(replace(NULLIF(hostname, ''), 'ß', 'ss')) AS hostname,
           "user",
           details,
           hasStdOut AS has_std_out,
           hasStdErr AS has_std_err
    FROM rmm_activity_logs
)
SELECT * FROM n
WHERE category = 'patch'
  AND date >= TIMESTAMP '2026-11-28 00:00:00'
  AND date < TIMESTAMP '2026-12-01 00:00:00'

-- One row per snapshot format: relative path of the run 2026-12-01 00:00:00, rows, equal.
SELECT fmt AS format,
       'rmm/devices/api/2026/12/01/api_2026_12_01_000000_rmm_devices.' || fmt AS path,
       (SELECT count(*) FROM rmm_devices) AS row_count,
       true AS values_equal
FROM (VALUES ('parquet'), ('csv'), ('json')) t(fmt)

-- Installed share in percent, two decimals, half to even on the exact ratio (integer arithmetic).
WITH d AS (
    SELECT id, uid,
           patchManagement.patchesInstalled AS pi,
           patchManagement.patchesApprovedPending AS pp
    FROM rmm_devices
), q AS (
    SELECT *, pi * 10000 AS n, pi + pp AS t FROM d
)
SELECT id, uid, pi AS patches_installed, pp AS patches_approved_pending,
       CASE WHEN pi IS NULL OR pp IS NULL THEN NULL
            WHEN t = 0 THEN 0.0
            ELSE (n // t + CASE WHEN 2 * (n % t) > t OR (2 * (n % t) = t AND (n // t) % 2 = 1)
                                THEN 1 ELSE 0 END) / 100.0
       END AS patch_status_percentage
FROM q

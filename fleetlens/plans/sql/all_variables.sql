-- Account and site variables together.
SELECT v.id, v.name, v.value, v.masked,
       (SELECT uid FROM rmm_account) AS site_uid, (SELECT name FROM rmm_account) AS site_name
FROM rmm_variables v WHERE v.siteUid IS NULL
UNION ALL
SELECT v.id, v.name, v.value, v.masked, s.uid AS site_uid, s.name AS site_name
FROM rmm_variables v JOIN rmm_sites s ON v.siteUid = s.uid

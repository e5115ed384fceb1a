-- Site variables stamped with their site's uid and name; unknown sites give no rows.
SELECT v.id, v.name, v.value, v.masked, s.uid AS site_uid, s.name AS site_name
FROM rmm_variables v JOIN rmm_sites s ON v.siteUid = s.uid

-- Account-level variables stamped with the account's uid and name.
SELECT v.id, v.name, v.value, v.masked,
       (SELECT uid FROM rmm_account) AS site_uid, (SELECT name FROM rmm_account) AS site_name
FROM rmm_variables v WHERE v.siteUid IS NULL

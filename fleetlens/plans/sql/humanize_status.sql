-- Camel-case status codes as spaced words; NULL or '' gives NULL.
SELECT id, uid,
       CASE WHEN antivirus.antivirusStatus IS NULL OR antivirus.antivirusStatus = '' THEN NULL
            ELSE trim(regexp_replace(antivirus.antivirusStatus, '([A-Z])', ' \1', 'g')) END AS antivirus_status,
       CASE WHEN patchManagement.patchStatus IS NULL OR patchManagement.patchStatus = '' THEN NULL
            ELSE trim(regexp_replace(patchManagement.patchStatus, '([A-Z])', ' \1', 'g')) END AS patch_status
FROM rmm_devices

-- Upper-casing maps ß to SS (full case mapping).
-- AWS workspace tags for hostnames starting EC2AMAZ, WSAMZN or IP- at a word boundary.
WITH d AS (
    SELECT id, uid, NULLIF(upper(replace(hostname, 'ß', 'ss')), '') AS hostname FROM rmm_devices
)
SELECT id, uid, hostname,
       CASE WHEN regexp_matches(hostname, '^(EC2AMAZ|WSAMZN|IP-)\b') THEN 'AWS' END AS cloud_category,
       CASE WHEN regexp_matches(hostname, '^(EC2AMAZ|WSAMZN|IP-)\b') THEN 'Workspace' END AS cloud_type
FROM d

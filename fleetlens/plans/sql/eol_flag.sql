-- End-of-life flags at the run date 2026-12-01 under both mart defaults.
WITH lc_norm AS (
    SELECT cycle,
           releaseLabel AS release_label,
           coalesce(feed = 'windows-server', false) AS is_server,
           CASE WHEN regexp_full_match(releaseDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(releaseDate AS DATE) END AS release_date,
           CASE WHEN regexp_full_match(eol, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(eol AS DATE) END AS eol_date,
           latest AS os_build,
           link,
           lts AS os_is_lts
    FROM eol_windows
),
lc_parts AS (
    SELECT *,
           CASE WHEN regexp_matches(cycle, '^(\w{4})') THEN regexp_extract(cycle, '^(\w{4})', 1) END AS head,
           coalesce(CASE WHEN regexp_matches(cycle, '^(\d{2}[A-Z]\d)') THEN regexp_extract(cycle, '^(\d{2}[A-Z]\d)', 1) END, CASE WHEN regexp_matches(cycle, '-(R2)') THEN regexp_extract(cycle, '-(R2)', 1) END, CASE WHEN regexp_matches(cycle, '^(\w{4})') THEN regexp_extract(cycle, '^(\w{4})', 1) END) AS version,
           CASE WHEN regexp_matches(release_label, '^(\S+)') THEN regexp_extract(release_label, '^(\S+)', 1) END AS model,
           CASE WHEN regexp_matches(cycle, '.*(SP\d+)') THEN regexp_extract(cycle, '.*(SP\d+)', 1) END AS service_pack,
           CASE WHEN contains(lower(coalesce(release_label, '')), 'iot') THEN 'IoT'
                WHEN contains(lower(coalesce(release_label, '')), '(e)') THEN 'Enterprise'
                WHEN contains(lower(coalesce(release_label, '')), '(w)') THEN 'Workstation'
                ELSE 'Standard' END AS os_release_edition
    FROM lc_norm
), lc_parsed AS (
    SELECT *,
           CASE WHEN starts_with(coalesce(version, model), 'R2') AND head IS NOT NULL THEN head || ' R2'
                ELSE coalesce(version, model) END AS release_info
    FROM lc_parts
),
lc_editions AS (
    SELECT cycle || '-w' AS cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, 'Workstation' AS os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition = 'Standard'
    UNION ALL
    SELECT cycle || '-e' AS cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, 'Enterprise' AS os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition = 'Standard'
    UNION ALL
    SELECT cycle || '-s' AS cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, 'Standard' AS os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition = 'Standard'
    UNION ALL
    SELECT cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_parsed WHERE os_release_edition <> 'Standard'
),
lifecycle AS (
    SELECT cycle || '-ltsc' AS cycle, is_server, release_date, eol_date, os_build, link, true AS os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_editions WHERE is_server AND os_is_lts
    UNION ALL
    SELECT cycle, is_server, release_date, eol_date, os_build, link, false AS os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_editions WHERE is_server AND os_is_lts
    UNION ALL
    SELECT cycle, is_server, release_date, eol_date, os_build, link, os_is_lts, os_release_edition, service_pack, release_info
    FROM lc_editions WHERE NOT coalesce(is_server AND os_is_lts, false)
)
SELECT cycle, is_server, os_is_lts, eol_date,
       coalesce(eol_date <= DATE '2026-12-01', true) AS is_eol_device,
       coalesce(eol_date <= DATE '2026-12-01', false) AS is_eol_patch
FROM lifecycle

-- Per bucket and Windows major version, the first workstation release in rank order.
WITH sf AS (
    SELECT feed_pos, cycle,
           CASE WHEN regexp_full_match(releaseDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(releaseDate AS DATE) END AS release_date,
           CASE WHEN regexp_full_match(support, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(support AS DATE) END AS support_date,
           CASE WHEN regexp_full_match(eol, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(eol AS DATE) END AS eol_date,
           lts, link
    FROM support_feed
), bucketed AS (
    SELECT *,
           CASE WHEN CAST(support_date AS TIMESTAMP) < TIMESTAMP '2026-12-01 00:00:00' THEN 'eol'
                WHEN CAST(support_date AS TIMESTAMP) > TIMESTAMP '2026-12-01 00:00:00' THEN 'newest' END AS bucket
    FROM sf
), first_ten AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY feed_pos) AS pos
        FROM bucketed WHERE bucket IS NOT NULL
    ) WHERE pos <= 10
), candidates AS (
    SELECT bucket,
           CAST(row_number() OVER (
               PARTITION BY bucket
               ORDER BY CASE WHEN bucket = 'eol' THEN support_date ELSE release_date END DESC NULLS LAST,
                        feed_pos) AS INTEGER) AS rank,
           feed_pos, cycle, release_date, support_date, eol_date, lts, link
    FROM first_ten
), parsed AS (
    SELECT *,
           regexp_extract(cycle, '^(\d{2}),\sversion\s(\w{4})\s?([()EWLTSIoT]+)', 1) AS win_num,
           regexp_extract(cycle, '^(\d{2}),\sversion\s(\w{4})\s?([()EWLTSIoT]+)', 2) AS release_name,
           regexp_extract(cycle, '^(\d{2}),\sversion\s(\w{4})\s?([()EWLTSIoT]+)', 3) AS edition
    FROM candidates
    WHERE regexp_matches(cycle, '^(\d{2}),\sversion\s(\w{4})\s?([()EWLTSIoT]+)')
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bucket, win_num ORDER BY rank) AS n
        FROM parsed WHERE edition IN ('(W)', '(E)(W)')
    ) WHERE n = 1
)
SELECT bucket, win_num, release_name, edition, release_date,
       support_date AS end_of_support_date, lts AS is_lts, link,
       CASE WHEN release_date IS NOT NULL THEN strftime(release_date, '%B') || ' ' || CAST(day(release_date) AS VARCHAR) || CASE WHEN day(release_date) IN (1, 21, 31) THEN 'st' WHEN day(release_date) IN (2, 22) THEN 'nd' WHEN day(release_date) IN (3, 23) THEN 'rd' ELSE 'th' END || ', ' || strftime(release_date, '%Y') END AS release_date_text,
       CASE WHEN support_date IS NOT NULL THEN strftime(support_date, '%B') || ' ' || CAST(day(support_date) AS VARCHAR) || CASE WHEN day(support_date) IN (1, 21, 31) THEN 'st' WHEN day(support_date) IN (2, 22) THEN 'nd' WHEN day(support_date) IN (3, 23) THEN 'rd' ELSE 'th' END || ', ' || strftime(support_date, '%Y') END AS end_of_support_text,
       DATE '2026-12-08' AS rollout_date,
       'December 8th, 2026' AS rollout_text
FROM picked

-- Up to ten rows past support and ten still supported, ranked per bucket (run 2026-12-01).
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
)
SELECT * FROM candidates

-- Diagnostics on one line (each CR and LF a space), first 500 characters; '' gives NULL.
SELECT alertUid AS alert_uid, feed, page_no, page_pos,
       CASE WHEN diagnostics IS NULL OR diagnostics = '' THEN NULL
            ELSE substring(replace(replace(diagnostics, chr(13), ' '), chr(10), ' '), 1, 500) END AS diagnostics
FROM rmm_alerts

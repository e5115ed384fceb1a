-- Resolved pages up to the first later page whose newest alert is before 2026-11-26.
WITH r AS (
    SELECT alertUid AS alert_uid, feed, page_no, page_pos, priority, diagnostics, resolved,
           resolvedBy AS resolved_by, CASE WHEN resolvedOn >= -62135596800000 AND resolvedOn < 253402300800000 THEN make_timestamp(resolvedOn * 1000) END AS resolved_on, muted,
           ticketNumber AS ticket_number, CASE WHEN "timestamp" >= -62135596800000 AND "timestamp" < 253402300800000 THEN make_timestamp("timestamp" * 1000) END AS "timestamp",
           autoresolveMins AS autoresolve_mins, alertContext AS alert_context,
           responseActions AS response_actions,
           alertSourceInfo.deviceUid AS device_uid,
           upper(replace(alertSourceInfo.deviceName, 'ß', 'ss')) AS hostname,
           alertSourceInfo.siteUid AS site_uid, alertSourceInfo.siteName AS site_name,
           alertMonitorInfo.createsTicket AS creates_ticket, alertMonitorInfo.sendsEmails AS sends_emails
    FROM rmm_alerts
    WHERE feed = 'resolved'
), pages AS (
    SELECT page_no, max("timestamp") AS newest FROM r GROUP BY page_no
), first_page AS (
    SELECT min(page_no) AS p FROM r
), stop_page AS (
    SELECT min(page_no) AS p FROM pages
    WHERE page_no > (SELECT p FROM first_page) AND newest < TIMESTAMP '2026-11-26 00:00:00'
)
SELECT r.* FROM r
WHERE (SELECT p FROM stop_page) IS NULL OR r.page_no < (SELECT p FROM stop_page)

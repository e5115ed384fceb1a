-- Source fields as given and the monitor's e-mail and ticket flags.
SELECT alertUid AS alert_uid, feed, page_no, page_pos,
       alertSourceInfo.deviceUid AS "deviceUid", alertSourceInfo.deviceName AS "deviceName",
       alertSourceInfo.siteUid AS "siteUid", alertSourceInfo.siteName AS "siteName",
       alertMonitorInfo.sendsEmails AS "SendsEmails", alertMonitorInfo.createsTicket AS "CreatesTicket"
FROM rmm_alerts

-- All 'patch' rows numbered 1..n by activity id (copies included).
SELECT row_number() OVER (ORDER BY id) AS row_no, id
FROM rmm_activity_logs
WHERE category = 'patch'

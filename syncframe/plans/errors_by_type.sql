-- Error outcomes by the first 50 characters of their message.
SELECT CASE WHEN message IS NULL OR trim(message) = '' THEN 'unknown' ELSE substr(message, 1, 50) END AS error_type, count(*) AS errors
FROM outcomes WHERE lower(trim(action)) IN ('error', 'failed') GROUP BY ALL

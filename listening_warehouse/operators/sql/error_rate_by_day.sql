-- Daily events, 404 errors and their share.
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date, count(*) AS events,
       CAST(sum(CASE WHEN status = 404 THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       CAST(sum(CASE WHEN status = 404 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS error_rate
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1

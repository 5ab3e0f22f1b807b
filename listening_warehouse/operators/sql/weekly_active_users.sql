-- Distinct listeners, and paid listeners, per ISO week.
WITH e AS (SELECT userId, level, make_timestamp((ts // 1000) * 1000000) AS st
           FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL)
SELECT CAST(isoyear(st) AS INTEGER) AS iso_year, CAST(week(st) AS INTEGER) AS iso_week,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM e GROUP BY 1, 2

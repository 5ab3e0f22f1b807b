-- Active listeners per registration-month cohort and activity month.
WITH r AS (SELECT userId, registration, ts FROM listen_events
           WHERE userId IS NOT NULL AND registration IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT userId, CAST(date_trunc('month', make_timestamp((min(registration) // 1000) * 1000000)) AS DATE) AS cohort_month
           FROM r GROUP BY userId),
     m AS (SELECT DISTINCT userId, CAST(date_trunc('month', make_timestamp((ts // 1000) * 1000000)) AS DATE) AS activity_month FROM r),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, m.activity_month, count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (userId) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, m.activity_month

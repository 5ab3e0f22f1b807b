-- Per day: active listeners, first-time listeners and returning ones.
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date
           FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
     f AS (SELECT userId, min(date) AS first_date FROM d GROUP BY userId)
SELECT d.date, count(*) AS active, CAST(sum(CASE WHEN d.date = f.first_date THEN 1 ELSE 0 END) AS BIGINT) AS new,
       count(*) - sum(CASE WHEN d.date = f.first_date THEN 1 ELSE 0 END) AS returning
FROM d JOIN f USING (userId) GROUP BY d.date

-- Distinct event seconds with calendar parts (ISO week, calendar year, Sunday = 0).
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM s

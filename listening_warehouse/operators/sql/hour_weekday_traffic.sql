-- Events per weekday (Sunday = 0) and hour of the event second.
WITH e AS (SELECT make_timestamp((ts // 1000) * 1000000) AS st FROM listen_events WHERE ts IS NOT NULL)
SELECT CAST(dayofweek(st) AS INTEGER) AS weekday, CAST(hour(st) AS INTEGER) AS hour, count(*) AS events
FROM e GROUP BY 1, 2

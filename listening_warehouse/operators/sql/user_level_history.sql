-- Each listener's level as intervals, one per stretch of unchanged level in event order.
WITH r AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_events
           WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
g AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev
      FROM r),
s AS (SELECT * FROM g WHERE prev IS NULL OR prev <> level),
n AS (SELECT *, lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS next_ts
      FROM s)
SELECT userId AS user_id, level, make_timestamp((ts // 1000) * 1000000) AS valid_from,
       make_timestamp((next_ts // 1000) * 1000000) AS valid_to, next_ts IS NULL AS is_current
FROM n

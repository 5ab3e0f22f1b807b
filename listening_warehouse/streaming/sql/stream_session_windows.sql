-- Per-listener sessions: a new one at each event 30 minutes or more after the previous.
WITH r AS (SELECT userId, ts // 1000 AS s FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(s) OVER (PARTITION BY userId ORDER BY s) AS p FROM r),
k AS (SELECT *, sum(CASE WHEN p IS NULL OR s - p >= 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY s ROWS UNBOUNDED PRECEDING) AS idx
      FROM g)
SELECT userId AS user_id, make_timestamp(min(s) * 1000000) AS session_start,
       make_timestamp((max(s) + 1800) * 1000000) AS session_end, count(*) AS events
FROM k GROUP BY userId, idx

-- Sessions of each listener split by more than 30 minutes without events; repeats count once.
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT userId, ts, count(*) AS n, count(*) FILTER (WHERE page = 'NextSong') AS p
      FROM r GROUP BY userId, ts),
g AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts FROM t),
k AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS idx
      FROM g)
SELECT userId AS user_id, CAST(idx AS INTEGER) AS session_index, min(ts) AS start_ms, max(ts) AS end_ms,
       CAST(sum(n) AS BIGINT) AS events, CAST(sum(p) AS BIGINT) AS plays
FROM k GROUP BY userId, idx

-- Exact distinct listeners per [s, s + 1 hour), s on every 15-minute boundary.
WITH r AS (SELECT userId, ts // 1000 AS s FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT userId, (s // 900) * 900 - k * 900 AS ws FROM r, range(4) AS t(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(DISTINCT userId) AS active_users
FROM w GROUP BY ws

-- Listeners who cancelled, with cancellation time, level then, tenure and plays before.
WITH cc AS (SELECT userId, min(ts) AS cancel_ms FROM listen_events
            WHERE userId IS NOT NULL AND page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY userId),
     lv AS (SELECT cc.userId, min(e.level) AS level FROM cc JOIN listen_events e
            ON e.userId = cc.userId AND e.page = 'Cancellation Confirmation' AND e.ts = cc.cancel_ms GROUP BY cc.userId)
SELECT cc.userId AS user_id, cc.cancel_ms, lv.level,
       (cc.cancel_ms - min(e.registration)) / 86400000.0 AS tenure_days,
       CAST(sum(CASE WHEN e.page = 'NextSong' AND e.ts < cc.cancel_ms THEN 1 ELSE 0 END) AS BIGINT) AS plays_before
FROM cc JOIN lv USING (userId) JOIN listen_events e ON e.userId = cc.userId
GROUP BY cc.userId, cc.cancel_ms, lv.level

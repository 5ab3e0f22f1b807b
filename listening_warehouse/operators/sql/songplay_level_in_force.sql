-- Stored song plays with the level interval that covers their time.
WITH r AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev FROM r),
h AS (SELECT userId, level, make_timestamp((ts // 1000) * 1000000) AS valid_from,
             make_timestamp((lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) // 1000) * 1000000) AS valid_to
      FROM g WHERE prev IS NULL OR prev <> level)
SELECT s.songplay_id, s.user_id, s.start_time, s.level, h.level AS level_in_force, h.valid_from, h.valid_to, s.level = h.level AS agrees
FROM star_songplays s LEFT JOIN h ON s.user_id = h.userId AND s.start_time >= h.valid_from AND (h.valid_to IS NULL OR s.start_time < h.valid_to)

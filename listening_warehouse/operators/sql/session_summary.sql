-- One row per app session (sessionId, userId).
SELECT sessionId AS session_id, userId AS user_id, count(*) AS events,
       CAST(sum(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS BIGINT) AS plays,
       count(DISTINCT itemInSession) AS items, min(ts) AS start_ms, max(ts) AS end_ms,
       max(ts) - min(ts) AS duration_ms
FROM listen_events GROUP BY sessionId, userId

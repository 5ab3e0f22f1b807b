-- Daily events, plays, distinct listeners and distinct sessions.
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date, count(*) AS events,
       CAST(sum(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS BIGINT) AS plays,
       count(DISTINCT userId) AS listeners, count(DISTINCT sessionId) AS sessions
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1

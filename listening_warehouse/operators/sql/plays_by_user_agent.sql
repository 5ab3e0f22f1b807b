-- Plays and listeners per exact user-agent string.
SELECT userAgent AS user_agent, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' AND userAgent IS NOT NULL GROUP BY userAgent

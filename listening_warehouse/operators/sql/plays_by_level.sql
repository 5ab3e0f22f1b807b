-- Plays, listeners and listening seconds per level.
SELECT level, count(*) AS plays, count(DISTINCT userId) AS listeners, sum(length) AS listen_seconds
FROM listen_events WHERE page = 'NextSong' GROUP BY level

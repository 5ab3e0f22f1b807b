-- Song pairs played in at least three common sessions (userId, sessionId).
WITH s AS (SELECT DISTINCT userId, sessionId, song FROM listen_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions
FROM s a JOIN s b ON a.userId = b.userId AND a.sessionId = b.sessionId AND a.song < b.song
GROUP BY a.song, b.song
HAVING count(*) >= 3

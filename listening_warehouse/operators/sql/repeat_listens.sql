-- Listener and song pairs played at least five times.
SELECT userId AS user_id, song, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL
GROUP BY userId, song HAVING count(*) >= 5

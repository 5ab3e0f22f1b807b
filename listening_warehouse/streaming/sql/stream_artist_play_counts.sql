-- Plays per reported artist name, repeats included.
SELECT artist, count(*) AS plays
FROM listen_events
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist

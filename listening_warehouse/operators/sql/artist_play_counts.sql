-- Plays and distinct listeners per reported artist name.
SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist

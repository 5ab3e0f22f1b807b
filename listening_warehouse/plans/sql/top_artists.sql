-- Artist names with the most song plays, each play counted once per artist dimension row.
WITH f AS (SELECT c.artist_id FROM listen_events e LEFT JOIN song_catalog c ON e.song = c.title),
     a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
SELECT a.name AS artist_name, count(*) AS songplay_count
FROM f JOIN a ON f.artist_id = a.artist_id
WHERE f.artist_id IS NOT NULL
GROUP BY a.name
ORDER BY songplay_count DESC, artist_name ASC NULLS LAST
LIMIT 5

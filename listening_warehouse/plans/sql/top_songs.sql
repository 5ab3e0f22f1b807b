-- The ten catalog songs with the most song-play fact rows.
SELECT c.song_id, count(*) AS songplay_count
FROM listen_events e JOIN song_catalog c ON e.song = c.title
WHERE c.song_id IS NOT NULL
GROUP BY c.song_id
ORDER BY songplay_count DESC, song_id ASC
LIMIT 10

-- Row counts of the staging tables and of the star tables built from them.
WITH f AS (SELECT e.ts FROM listen_events e LEFT JOIN song_catalog c ON e.song = c.title)
SELECT 'staging_events_table' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'staging_songs_table', count(*) FROM song_catalog
UNION ALL SELECT 'songplay_table', count(*) FROM f
UNION ALL SELECT 'user_table', count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events)
UNION ALL SELECT 'song_table', count(*) FROM song_catalog
UNION ALL SELECT 'artist_table', count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'time_table', count(*) FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) FROM listen_events)

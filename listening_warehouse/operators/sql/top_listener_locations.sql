-- The ten listener locations with the most plays.
SELECT location, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' AND location IS NOT NULL
GROUP BY location ORDER BY plays DESC, location ASC LIMIT 10

-- Hours of day with the most song-play fact rows.
WITH f AS (SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time
           FROM listen_events e LEFT JOIN song_catalog c ON e.song = c.title),
     t AS (SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour FROM f)
SELECT t.hour, count(*) AS songplay_count
FROM f JOIN t ON f.start_time = t.start_time
GROUP BY t.hour
ORDER BY songplay_count DESC, hour ASC NULLS LAST
LIMIT 5

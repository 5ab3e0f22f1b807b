-- Song-play fact rows per weekday (Sunday = 0), busiest first.
WITH f AS (SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time
           FROM listen_events e LEFT JOIN song_catalog c ON e.song = c.title)
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, count(*) AS songplay_count
FROM f WHERE start_time IS NOT NULL
GROUP BY 1
ORDER BY songplay_count DESC, weekday ASC NULLS LAST

-- Matched song-play fact rows per release decade of the matched record.
SELECT CAST(CASE WHEN c.year IS NULL OR c.year = 0 THEN NULL ELSE c.year - c.year % 10 END AS INTEGER) AS decade,
       count(*) AS songplay_count
FROM listen_events e JOIN song_catalog c ON e.song = c.title
GROUP BY 1

-- Fact rows per subscription level and hour of day.
SELECT e.level, CAST(hour(make_timestamp((e.ts // 1000) * 1000000)) AS INTEGER) AS hour, count(*) AS songplay_count
FROM listen_events e LEFT JOIN song_catalog c ON e.song = c.title
WHERE e.ts IS NOT NULL
GROUP BY 1, 2

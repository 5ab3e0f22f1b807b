-- Listeners and plays per (gender, level) over events with a user.
SELECT gender, level, count(DISTINCT userId) AS users,
       CAST(sum(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS BIGINT) AS plays
FROM listen_events WHERE userId IS NOT NULL GROUP BY gender, level

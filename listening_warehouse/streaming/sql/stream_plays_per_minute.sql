-- Plays per aligned event-time minute, over every row however late it arrives.
SELECT make_timestamp(((ts // 1000) // 60) * 60 * 1000000) AS window_start,
       make_timestamp(((ts // 1000) // 60 + 1) * 60 * 1000000) AS window_end,
       count(*) AS plays
FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY (ts // 1000) // 60

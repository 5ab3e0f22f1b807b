-- Song-play fact rows: every event left-joined to catalog records of the same exact title.
SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
       e.userId AS user_id, e.level, c.song_id, c.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e
LEFT JOIN song_catalog c ON e.song = c.title

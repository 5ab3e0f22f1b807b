-- One profile row per listener.
SELECT userId AS user_id, count(*) AS events,
       CAST(sum(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS BIGINT) AS plays,
       count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS songs,
       sum(CASE WHEN page = 'NextSong' THEN length END) AS listen_seconds,
       min(make_timestamp((ts // 1000) * 1000000)) AS first_seen,
       max(make_timestamp((ts // 1000) * 1000000)) AS last_seen
FROM listen_events WHERE userId IS NOT NULL GROUP BY userId

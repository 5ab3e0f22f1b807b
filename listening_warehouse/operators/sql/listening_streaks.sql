-- Each listener's longest run of consecutive play days.
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date
           FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
     i AS (SELECT userId, date, date - CAST(row_number() OVER (PARTITION BY userId ORDER BY date) AS INTEGER) AS island FROM d),
     runs AS (SELECT userId, count(*) AS len, min(date) AS start FROM i GROUP BY userId, island),
     ranked AS (SELECT userId, len, start, row_number() OVER (PARTITION BY userId ORDER BY len DESC, start ASC) AS rn,
                       sum(len) OVER (PARTITION BY userId) AS days FROM runs)
SELECT userId AS user_id, CAST(len AS INTEGER) AS longest_streak_days, start AS streak_start, CAST(days AS INTEGER) AS play_days
FROM ranked WHERE rn = 1

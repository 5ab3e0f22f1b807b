-- Fact rows and distinct listeners at five grains of time, by level and over all levels.
WITH f AS (SELECT make_timestamp((e.ts // 1000) * 1000000) AS t, e.level, e.userId
           FROM listen_events e LEFT JOIN song_catalog c ON e.song = c.title WHERE e.ts IS NOT NULL),
p AS (SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
             CAST(hour(t) AS INTEGER) AS hour, level, userId FROM f)
SELECT year, month, day, hour, level, count(*) AS songplay_count, count(DISTINCT userId) AS listeners
FROM p GROUP BY GROUPING SETS ((year, month, day, hour, level), (year, month, day, level), (year, month, level), (year, level), (level),
                               (year, month, day, hour), (year, month, day), (year, month), (year), ())

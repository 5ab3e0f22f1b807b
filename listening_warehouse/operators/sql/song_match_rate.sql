-- Per day: plays, plays with an exact catalog title, and their share.
WITH p AS (SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date,
                  song IN (SELECT title FROM song_catalog WHERE title IS NOT NULL) AS known
           FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT date, count(*) AS plays, CAST(sum(CASE WHEN known THEN 1 ELSE 0 END) AS BIGINT) AS matched,
       CAST(sum(CASE WHEN known THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY date

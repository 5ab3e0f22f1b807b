-- Per day: the most songs playing in one second, counted second by second, and the first such second.
WITH p AS (SELECT DISTINCT * FROM listen_events
           WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1 AND isfinite(length)),
     s AS (SELECT unnest(range(ts // 1000, ts // 1000 + CAST(floor(length) AS BIGINT))) AS second FROM p),
     n AS (SELECT second, count(*) AS plays FROM s GROUP BY second),
     r AS (SELECT *, row_number() OVER (PARTITION BY second // 86400 ORDER BY plays DESC, second) AS rank FROM n)
SELECT CAST(make_timestamp(second * 1000000) AS DATE) AS date, plays AS peak_plays, make_timestamp(second * 1000000) AS peak_time
FROM r WHERE rank = 1

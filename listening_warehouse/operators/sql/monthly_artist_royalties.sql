-- Each paying listener's month, worth 1, split among artists by plays.
WITH p AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, userId, artist, count(*) AS plays
           FROM (SELECT DISTINCT * FROM listen_events)
           WHERE page = 'NextSong' AND level = 'paid' AND userId IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
s AS (SELECT *, plays / sum(plays) OVER (PARTITION BY month, userId) AS share FROM p)
SELECT month, artist, CAST(sum(plays) AS BIGINT) AS plays, count(*) AS listeners, sum(share) AS payout FROM s GROUP BY ALL

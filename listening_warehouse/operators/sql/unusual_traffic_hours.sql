-- Hours more than six median distances from the median of the same hour of the week.
WITH n AS (SELECT CAST(floor(ts / 3600000) AS BIGINT) AS hour, count(*) AS n FROM listen_events WHERE ts IS NOT NULL GROUP BY 1),
h AS (SELECT g.hour, coalesce(n.n, 0) AS events
      FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM n) g LEFT JOIN n USING (hour)),
m AS (SELECT *, median(events) OVER (PARTITION BY hour % 168) AS expected FROM h),
s AS (SELECT *, greatest(median(abs(events - expected)) OVER (PARTITION BY hour % 168), 1) AS spread FROM m)
SELECT make_timestamp(hour * 3600000000) AS hour_start, events, expected, (events - expected) / spread AS score
FROM s WHERE abs(events - expected) / spread > 6

-- Kaplan-Meier survival per starting level, by whole days since registration.
WITH u AS (SELECT userId, min(registration) AS registered, min(ts) AS first_ts, arg_min(level, (ts, level)) AS level,
                  min(ts) FILTER (page = 'Cancellation Confirmation') AS cancelled, max(ts) AS last_ts
           FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY userId),
d AS (SELECT level, (first_ts - registered) // 86400000 AS start, (coalesce(cancelled, last_ts) - registered) // 86400000 AS stop,
             cancelled IS NOT NULL AS cancelled
      FROM u WHERE registered <= first_ts),
e AS (SELECT level, stop AS day, count(*) AS cancelled FROM d WHERE cancelled GROUP BY ALL),
r AS (SELECT e.level, e.day, count(*) AS at_risk, any_value(e.cancelled) AS cancelled
      FROM e JOIN d ON d.level = e.level AND e.day BETWEEN d.start AND d.stop GROUP BY ALL)
SELECT level, day, at_risk, cancelled, product(1 - cancelled / at_risk) OVER (PARTITION BY level ORDER BY day) AS survival FROM r

-- Bursts of two or more errors of a listener, each at most a day after the one before.
WITH e AS (SELECT DISTINCT userId, ts FROM listen_events WHERE status = 404 AND userId IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > 86400000, true) AS starts FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts)),
b AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY userId ORDER BY ts) AS burst FROM g),
n AS (SELECT *, row_number() OVER (PARTITION BY userId, burst ORDER BY ts) AS nth FROM b)
SELECT userId AS user_id, min(ts) FILTER (nth = 2) AS opened_ms, max(ts) + 86400000 AS closed_ms, count(*) AS errors
FROM n GROUP BY userId, burst HAVING count(*) > 1

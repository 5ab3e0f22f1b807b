-- Per listener who opened Upgrade: free at that time, submitted an upgrade, paid afterwards.
WITH r AS (SELECT userId, ts, page, level FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
     f AS (SELECT userId, min(ts) AS first_view_ms FROM r WHERE page = 'Upgrade' GROUP BY userId),
     b AS (SELECT f.userId, max(r.ts) AS last_ts FROM f JOIN r ON r.userId = f.userId AND r.ts <= f.first_view_ms GROUP BY f.userId)
SELECT f.userId AS user_id, f.first_view_ms,
       coalesce((SELECT bool_or(r.level = 'free') FROM r JOIN b ON r.userId = b.userId AND r.ts = b.last_ts WHERE r.userId = f.userId), false) AS was_free,
       coalesce((SELECT bool_or(r.page = 'Submit Upgrade' AND r.ts >= f.first_view_ms) FROM r WHERE r.userId = f.userId), false) AS submitted,
       coalesce((SELECT bool_or(r.level = 'paid' AND r.ts > f.first_view_ms) FROM r WHERE r.userId = f.userId), false) AS paid_after
FROM f

-- Views of the Upgrade page with the first submission within seven days.
SELECT v.userId AS user_id, v.ts AS view_ms, min(s.ts) AS submit_ms
FROM listen_events v LEFT JOIN listen_events s
  ON s.page = 'Submit Upgrade' AND s.userId = v.userId AND s.ts BETWEEN v.ts AND v.ts + 604800000
WHERE v.page = 'Upgrade' AND v.userId IS NOT NULL AND v.ts IS NOT NULL
GROUP BY ALL

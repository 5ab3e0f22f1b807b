-- Events and distinct users per (page, auth, status).
SELECT page, auth, status, count(*) AS events, count(DISTINCT userId) AS users
FROM listen_events GROUP BY page, auth, status

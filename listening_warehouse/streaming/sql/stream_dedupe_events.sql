-- Every distinct event row once.
SELECT DISTINCT * FROM listen_events

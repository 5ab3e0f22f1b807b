-- One copy of each distinct event row.
SELECT DISTINCT * FROM listen_events

-- Each listener's latest profile and level: their event with the greatest (ts, sessionId, itemInSession).
WITH r AS (SELECT userId, firstName, lastName, gender, level, ts, sessionId, itemInSession
           FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
                level DESC NULLS LAST) AS rn
      FROM r)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp((ts // 1000) * 1000000) AS last_seen
FROM b WHERE rn = 1

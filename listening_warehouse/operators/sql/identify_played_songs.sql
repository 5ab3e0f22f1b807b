-- Each play with the catalog record of the same title and artist that is closest in length.
WITH p AS (SELECT row_number() OVER () AS i, * FROM listen_events WHERE page = 'NextSong'),
     r AS (SELECT p.i, c.song_id, c.artist_id, row_number() OVER (
               PARTITION BY p.i ORDER BY abs(c.duration - p.length) ASC NULLS LAST, c.song_id, c.artist_id) AS n
           FROM p JOIN song_catalog c
             ON lower(regexp_replace(p.song, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.title, '^\s+|\s+$', '', 'g'))
            AND lower(regexp_replace(p.artist, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.artist_name, '^\s+|\s+$', '', 'g')))
SELECT p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.ts, p.song, p.artist,
       p.length, r.song_id, r.artist_id
FROM p LEFT JOIN r ON p.i = r.i AND r.n = 1

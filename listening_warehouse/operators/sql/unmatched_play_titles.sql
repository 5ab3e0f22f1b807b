-- Most played titles without an exact catalog match, flagging loose (case / outer blank) matches.
WITH u AS (SELECT song, count(*) AS plays FROM listen_events
           WHERE page = 'NextSong' AND song IS NOT NULL
             AND song NOT IN (SELECT title FROM song_catalog WHERE title IS NOT NULL)
           GROUP BY song),
     l AS (SELECT DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS k FROM song_catalog WHERE title IS NOT NULL)
SELECT song, plays, lower(regexp_replace(song, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM l) AS near_match
FROM u ORDER BY plays DESC, song ASC LIMIT 20

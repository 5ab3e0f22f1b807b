-- The five most played artist names of each ISO week.
WITH f AS (SELECT make_timestamp((e.ts // 1000) * 1000000) AS t, c.artist_id
           FROM listen_events e JOIN song_catalog c ON e.song = c.title WHERE e.ts IS NOT NULL),
     a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude FROM song_catalog),
     n AS (SELECT isoyear(t) AS y, week(t) AS w, a.name, count(*) AS c FROM f JOIN a ON f.artist_id = a.artist_id GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY y, w ORDER BY c DESC, name ASC NULLS LAST) AS rank FROM n)
SELECT CAST(y AS INTEGER) AS iso_year, CAST(w AS INTEGER) AS iso_week, CAST(rank AS INTEGER) AS rank,
       name AS artist_name, c AS songplay_count
FROM r WHERE rank <= 5

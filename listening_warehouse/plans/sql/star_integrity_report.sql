-- Per star build: fact rows that name a time or an artist without a row in the same build.
WITH f AS (SELECT build_id,
                  start_time IS NOT NULL AND NOT EXISTS (
                      SELECT 1 FROM star_times t WHERE t.build_id = p.build_id AND t.start_time = p.start_time) AS no_time,
                  artist_id IS NOT NULL AND NOT EXISTS (
                      SELECT 1 FROM star_artists a WHERE a.build_id = p.build_id AND a.artist_id = p.artist_id) AS no_artist
           FROM star_songplays p)
SELECT build_id, count(*) AS songplays, count(*) FILTER (no_time) AS missing_time,
       count(*) FILTER (no_artist) AS missing_artist, count(*) FILTER (no_time OR no_artist) AS incomplete
FROM f GROUP BY build_id

-- The three most played reported artists per listener location.
WITH c AS (SELECT location, artist, count(*) AS plays FROM listen_events
           WHERE page = 'NextSong' AND location IS NOT NULL AND artist IS NOT NULL GROUP BY location, artist),
     r AS (SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist ASC) AS INTEGER) AS rank,
                  artist, plays FROM c)
SELECT location, rank, artist, plays FROM r WHERE rank <= 3

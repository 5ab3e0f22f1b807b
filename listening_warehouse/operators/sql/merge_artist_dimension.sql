-- One row per artist id with its majority name, non-empty location and coordinate pair.
WITH ids AS (SELECT DISTINCT artist_id FROM song_catalog WHERE artist_id IS NOT NULL),
n AS (SELECT artist_id, artist_name AS name, count(*) AS c FROM song_catalog
      WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name),
nb AS (SELECT artist_id, name FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY c DESC, name) AS rn
                                    FROM n) WHERE rn = 1),
l AS (SELECT artist_id, artist_location AS location, count(*) AS c FROM song_catalog
      WHERE artist_location IS NOT NULL AND artist_location <> '' GROUP BY artist_id, artist_location),
lb AS (SELECT artist_id, location FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY c DESC, location) AS rn
                                        FROM l) WHERE rn = 1),
g AS (SELECT artist_id, artist_latitude AS lat, artist_longitude AS lon, count(*) AS c FROM song_catalog
      WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
      GROUP BY artist_id, artist_latitude, artist_longitude),
gb AS (SELECT artist_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY c DESC, lat, lon) AS rn
                                        FROM g) WHERE rn = 1)
SELECT ids.artist_id, nb.name, lb.location, gb.lat AS lattitude, gb.lon AS longitude
FROM ids LEFT JOIN nb ON ids.artist_id = nb.artist_id LEFT JOIN lb ON ids.artist_id = lb.artist_id
     LEFT JOIN gb ON ids.artist_id = gb.artist_id

-- Catalog records occurring more than once, with their number of copies.
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year, count(*) AS copies
FROM song_catalog
GROUP BY ALL HAVING count(*) >= 2

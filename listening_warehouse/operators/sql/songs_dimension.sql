-- Every catalog record projected to the song columns, duplicates kept.
SELECT song_id, title, artist_id, year, duration FROM song_catalog

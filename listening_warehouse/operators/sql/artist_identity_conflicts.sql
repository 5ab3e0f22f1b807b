-- Artist ids recorded under several names, and names shared by several ids.
WITH p AS (SELECT DISTINCT artist_id, artist_name FROM song_catalog
           WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
SELECT 'id_many_names' AS kind, artist_id AS value, count(*) AS variants FROM p GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'name_many_ids', artist_name, count(*) FROM p GROUP BY artist_name HAVING count(*) > 1

SELECT DISTINCT track_id, track_name, composer AS track_author, album_id, title AS playlist_name
FROM tracks LEFT JOIN albums USING (album_id)

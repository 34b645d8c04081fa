SELECT DISTINCT album_id, title AS album_title, artist_id FROM albums

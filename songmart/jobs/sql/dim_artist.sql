SELECT DISTINCT artist_id, artist_name FROM artists

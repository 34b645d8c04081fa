SELECT DISTINCT track_id, genre_id FROM tracks JOIN genres USING (genre_id)

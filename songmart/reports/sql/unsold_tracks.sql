SELECT track_id, track_name, album_id, count(DISTINCT playlist_id) AS playlist_count
FROM tracks LEFT JOIN (${playlist_entries}) USING (track_id)
WHERE track_id NOT IN (SELECT track_id FROM (${sales}))
GROUP BY ALL

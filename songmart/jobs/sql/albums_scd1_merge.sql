SELECT album_id,
    if(update_id IS NULL, a.title, u.title) AS album_title,
    if(update_id IS NULL, a.artist_id, u.artist_id) AS artist_id,
    CASE WHEN a.album_id IS NULL THEN 'inserted'
        WHEN update_id IS NOT NULL
            AND (a.title IS DISTINCT FROM u.title OR a.artist_id IS DISTINCT FROM u.artist_id)
        THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM (SELECT DISTINCT * FROM albums) a FULL JOIN (${latest_album_updates}) u USING (album_id)

WITH listed AS (
    SELECT DISTINCT playlist_id, track_id, length_ms, g.genre_id, artist_id
    FROM (${playlist_entries}) JOIN tracks t USING (track_id)
    LEFT JOIN albums USING (album_id)
    LEFT JOIN genres g ON g.genre_id = t.genre_id
), main AS (
    SELECT playlist_id, genre_id AS main_genre_id FROM listed
    WHERE genre_id IS NOT NULL
    GROUP BY playlist_id, genre_id
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, genre_id) = 1
)
SELECT playlist_id, playlist_name, count(track_id) AS track_count,
    coalesce(sum(length_ms), 0)::BIGINT AS total_length_ms, count(DISTINCT genre_id) AS genre_count,
    count(DISTINCT artist_id) AS artist_count, main_genre_id
FROM (SELECT DISTINCT * FROM playlists)
LEFT JOIN listed USING (playlist_id)
LEFT JOIN main USING (playlist_id)
GROUP BY ALL

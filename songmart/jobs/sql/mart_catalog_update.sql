WITH catalog AS (
    SELECT album_id, count(DISTINCT track_id) AS track_count FROM tracks GROUP BY ALL
), sold AS (
    SELECT album_id, count(*) AS sale_count, sum(amount) AS revenue FROM (${sales}) GROUP BY ALL
)
SELECT album_id, album_title, artist_id, artist_name, coalesce(track_count, 0) AS track_count,
    if(title IS DISTINCT FROM album_title, coalesce(track_count, 0), 0) AS old_title_tracks,
    coalesce(sale_count, 0) AS sale_count, coalesce(revenue, 0) AS revenue
FROM (${albums_scd1_merge})
LEFT JOIN (${artists_scd0_merge}) USING (artist_id)
LEFT JOIN (SELECT DISTINCT album_id, title FROM albums) USING (album_id)
LEFT JOIN catalog USING (album_id)
LEFT JOIN sold USING (album_id)

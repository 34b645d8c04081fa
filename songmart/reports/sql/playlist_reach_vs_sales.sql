WITH reach AS (
    SELECT track_id, count(DISTINCT playlist_id) AS playlist_count
    FROM tracks LEFT JOIN (${playlist_entries}) USING (track_id)
    GROUP BY ALL
)
SELECT playlist_count, count(DISTINCT reach.track_id) AS track_count,
    count(DISTINCT s.track_id) AS sold_tracks, count(s.track_id) AS sale_count,
    coalesce(sum(amount), 0) AS revenue
FROM reach LEFT JOIN (${sales}) s ON s.track_id = reach.track_id
GROUP BY ALL

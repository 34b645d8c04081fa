WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size FROM (${playlist_entries})
)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_tracks,
    a.size + b.size - count(*) AS all_tracks, shared_tracks / all_tracks AS similarity
FROM listed a JOIN listed b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
GROUP BY playlist_a, playlist_b, a.size, b.size
HAVING 2 * shared_tracks >= all_tracks

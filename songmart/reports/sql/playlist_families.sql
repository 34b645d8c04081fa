WITH RECURSIVE pairs AS (${playlist_overlap}), links(a, b) AS (
    SELECT playlist_a, playlist_b FROM pairs UNION ALL SELECT playlist_b, playlist_a FROM pairs
), reached(playlist_id, relative) AS (
    SELECT playlist_id, playlist_id FROM playlists
    UNION
    SELECT playlist_id, b FROM reached JOIN links ON a = relative
)
SELECT playlist_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL

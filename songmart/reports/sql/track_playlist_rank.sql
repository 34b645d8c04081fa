WITH RECURSIVE listed AS (${playlist_entries}), start AS (
    SELECT track_id, count(*) AS playlist_count, 1 / count(*) OVER () AS even_share
    FROM listed GROUP BY track_id
), walk(step, track_id, playlist_count, score) AS (
    SELECT 0, * FROM start
    UNION ALL
    SELECT step + 1, track_id, playlist_count, 0.15 * even_share + 0.85 * sum(relayed)
    FROM (
        SELECT step, track_id,
            avg(score / playlist_count) OVER (PARTITION BY playlist_id) AS relayed
        FROM walk JOIN listed USING (track_id)
        WHERE step < 20
    ) JOIN start USING (track_id)
    GROUP BY step, track_id, playlist_count, even_share
)
SELECT track_id, playlist_count, score FROM walk WHERE step = 20

WITH records AS MATERIALIZED (${identified_records})
SELECT t.id AS track_id, t.v[2] AS track_name, t.v[6] AS track_author,
    try_cast(t.v[3] AS BIGINT) AS album_id, a.v[2] AS playlist_name,
    g.id AS genre_id, g.v[2] AS genre_name, t.file_no AS first_file_no
FROM (FROM records WHERE file_kind = 'track' AND is_first) t
LEFT JOIN (FROM records WHERE file_kind = 'album') a
    ON a.id = try_cast(t.v[3] AS BIGINT) AND a.file_no <= t.file_no
LEFT JOIN (FROM records WHERE file_kind = 'genre' AND is_first) g
    ON g.id = try_cast(t.v[5] AS BIGINT)
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY a.file_no DESC, a.line_no DESC) = 1

WITH ids(table_name, row_count, versions) AS (
    SELECT 'albums', count(*), count(DISTINCT t) FROM albums t GROUP BY album_id
    UNION ALL
    SELECT 'artists', count(*), count(DISTINCT t) FROM artists t GROUP BY artist_id
    UNION ALL
    SELECT 'employees', count(*), count(DISTINCT t) FROM employees t GROUP BY employee_id
    UNION ALL
    SELECT 'genres', count(*), count(DISTINCT t) FROM genres t GROUP BY genre_id
    UNION ALL
    SELECT 'invoice_lines', count(*), count(DISTINCT t)
    FROM invoice_lines t GROUP BY invoice_line_id
    UNION ALL
    SELECT 'invoices', count(*), count(DISTINCT t) FROM invoices t GROUP BY invoice_id
    UNION ALL
    SELECT 'playlists', count(*), count(DISTINCT t) FROM playlists t GROUP BY playlist_id
    UNION ALL
    SELECT 'shop_customers', count(*), count(DISTINCT t) FROM shop_customers t GROUP BY customer_id
    UNION ALL
    SELECT 'tracks', count(*), count(DISTINCT t) FROM tracks t GROUP BY track_id
)
SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count, count(versions) AS id_count,
    count(*) FILTER (row_count > 1) AS repeated_ids,
    count(*) FILTER (versions > 1) AS conflicting_ids,
    coalesce(max(row_count), 0) AS most_rows_of_an_id
FROM (${declared_columns}) LEFT JOIN ids USING (table_name)
WHERE column_no = 1 AND file_kind NOT IN ('mediatype', 'playlisttrack')
GROUP BY table_name

WITH links(link) AS (VALUES
    ('albums.artist_id'), ('tracks.album_id'), ('tracks.genre_id'),
    ('shop_customers.support_rep_id'), ('employees.reports_to'), ('invoices.customer_id'),
    ('invoice_lines.invoice_id'), ('invoice_lines.track_id'), ('playlist_tracks.playlist_id'),
    ('playlist_tracks.track_id'), ('invoices.billing_address')
), uses(link, is_null, is_found) AS (
    SELECT 'albums.artist_id', artist_id IS NULL, artist_id IN (SELECT artist_id FROM artists)
    FROM (SELECT DISTINCT * FROM albums)
    UNION ALL SELECT 'tracks.album_id', album_id IS NULL, album_id IN (SELECT album_id FROM albums)
    FROM (SELECT DISTINCT * FROM tracks)
    UNION ALL SELECT 'tracks.genre_id', genre_id IS NULL, genre_id IN (SELECT genre_id FROM genres)
    FROM (SELECT DISTINCT * FROM tracks)
    UNION ALL SELECT 'shop_customers.support_rep_id', support_rep_id IS NULL,
        support_rep_id IN (SELECT employee_id FROM employees)
    FROM (SELECT DISTINCT * FROM shop_customers)
    UNION ALL SELECT 'employees.reports_to', reports_to IS NULL,
        reports_to IN (SELECT employee_id FROM employees)
    FROM (SELECT DISTINCT * FROM employees)
    UNION ALL SELECT 'invoices.customer_id', customer_id IS NULL,
        customer_id IN (SELECT customer_id FROM shop_customers)
    FROM (SELECT DISTINCT * FROM invoices)
    UNION ALL SELECT 'invoice_lines.invoice_id', invoice_id IS NULL,
        invoice_id IN (SELECT invoice_id FROM invoices)
    FROM (SELECT DISTINCT * FROM invoice_lines)
    UNION ALL SELECT 'invoice_lines.track_id', track_id IS NULL,
        track_id IN (SELECT track_id FROM tracks)
    FROM (SELECT DISTINCT * FROM invoice_lines)
    UNION ALL SELECT 'playlist_tracks.playlist_id', playlist_id IS NULL,
        playlist_id IN (SELECT playlist_id FROM playlists)
    FROM (SELECT DISTINCT * FROM playlist_tracks)
    UNION ALL SELECT 'playlist_tracks.track_id', track_id IS NULL,
        track_id IN (SELECT track_id FROM tracks)
    FROM (SELECT DISTINCT * FROM playlist_tracks)
    UNION ALL SELECT 'invoices.billing_address', billing_address IS NULL,
        billing_address IN (SELECT street FROM (${dim_addresses}))
    FROM (SELECT DISTINCT * FROM invoices)
)
SELECT link, count(is_null) AS row_count, count(*) FILTER (is_null) AS null_keys,
    count(*) FILTER (is_found) AS matched, count(*) FILTER (NOT is_null AND NOT is_found) AS orphans
FROM links LEFT JOIN uses USING (link)
GROUP BY link

-- Every cell of the staging tables as text.
WITH cells AS (
    SELECT 'albums' AS table_name, to_json(t) AS cells FROM albums t
    UNION ALL SELECT 'artists', to_json(t) FROM artists t
    UNION ALL SELECT 'employees', to_json(t) FROM employees t
    UNION ALL SELECT 'genres', to_json(t) FROM genres t
    UNION ALL SELECT 'invoice_lines', to_json(t) FROM invoice_lines t
    UNION ALL SELECT 'invoices', to_json(t) FROM invoices t
    UNION ALL SELECT 'playlist_tracks', to_json(t) FROM playlist_tracks t
    UNION ALL SELECT 'playlists', to_json(t) FROM playlists t
    UNION ALL SELECT 'shop_customers', to_json(t) FROM shop_customers t
    UNION ALL SELECT 'tracks', to_json(t) FROM tracks t
)
SELECT table_name, column_name, cells ->> column_name AS value
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM cells)

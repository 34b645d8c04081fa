-- One row per declared column, under both the kind of file and the name of its table.
SELECT file_kind,
    CASE file_kind WHEN 'customer' THEN 'shop_customers' WHEN 'invoiceline' THEN 'invoice_lines'
        WHEN 'playlisttrack' THEN 'playlist_tracks' ELSE file_kind || 's' END AS table_name,
    generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name,
    try_cast(unnest(types) AS INTEGER) AS declared_length
FROM (${file_layouts})

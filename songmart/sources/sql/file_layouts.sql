-- The columns of each kind of file, with their type or, for text, their greatest length.
SELECT file_kind,
    list_transform(string_split(layout, ', '), lambda c: split_part(c, ' ', 1)) AS names,
    list_transform(string_split(layout, ', '), lambda c: split_part(c, ' ', 2)) AS types
FROM (VALUES
    ('album', 'album_id bigint, title 160, artist_id bigint'),
    ('artist', 'artist_id bigint, artist_name 120'),
    ('customer', 'customer_id bigint, first_name 40, last_name 20, company 80, address 70, '
        || 'city 40, state 40, country 40, postal_code 10, phone 24, fax 24, email 60, '
        || 'support_rep_id bigint'),
    ('employee', 'employee_id bigint, last_name 20, first_name 20, title 30, reports_to bigint, '
        || 'birth_date time, hire_date time, address 70, city 40, state 40, country 40, '
        || 'postal_code 10, phone 24, fax 24, email 60'),
    ('genre', 'genre_id bigint, genre_name 120'),
    ('invoice', 'invoice_id bigint, customer_id bigint, invoice_date time, billing_address 70, '
        || 'billing_city 40, billing_state 40, billing_country 40, billing_postal_code 10, '
        || 'total money'),
    ('invoiceline', 'invoice_line_id bigint, invoice_id bigint, track_id bigint, '
        || 'unit_price money, quantity int'),
    ('mediatype', 'media_type_id bigint, media_name 120'),
    ('playlist', 'playlist_id bigint, playlist_name 120'),
    ('playlisttrack', 'playlist_id bigint, track_id bigint'),
    ('track', 'track_id bigint, track_name 200, album_id bigint, media_type_id bigint, '
        || 'genre_id bigint, composer 220, length_ms int, size_bytes bigint, unit_price money')
) layouts(file_kind, layout)

WITH sold AS (${sales}), sized AS (
    SELECT album_id, count(DISTINCT track_id) AS track_count
    FROM albums JOIN tracks USING (album_id)
    GROUP BY ALL
), on_invoice AS (
    SELECT album_id, count(DISTINCT track_id) AS n FROM sold GROUP BY album_id, invoice_id
), in_library AS (
    SELECT album_id, count(DISTINCT track_id) AS n FROM sold GROUP BY album_id, customer_id
)
SELECT *,
    (SELECT count(*) FROM on_invoice WHERE album_id = a.album_id AND n = track_count)
        AS whole_invoices,
    (SELECT count(*) FROM in_library WHERE album_id = a.album_id AND n = track_count)
        AS whole_customers
FROM sized a
WHERE track_count >= 2

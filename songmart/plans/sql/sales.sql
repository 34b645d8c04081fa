-- Each invoice line whose track, invoice and customer exist, once, with what is known about it.
SELECT DISTINCT
    l.*, l.quantity * l.unit_price::DECIMAL(21, 2) AS amount,
    i.customer_id, i.invoice_date, year(i.invoice_date) AS year,
    i.billing_address, i.billing_city, i.billing_state, i.billing_country,
    c.country AS nationality, e.employee_id,
    t.track_name, t.composer, t.album_id, t.media_type_id, g.genre_id, g.genre_name
FROM invoice_lines l
JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN shop_customers c ON c.customer_id = i.customer_id
JOIN tracks t ON t.track_id = l.track_id
LEFT JOIN employees e ON e.employee_id = c.support_rep_id
LEFT JOIN genres g ON g.genre_id = t.genre_id

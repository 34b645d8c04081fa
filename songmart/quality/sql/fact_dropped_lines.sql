SELECT DISTINCT invoice_line_id, l.invoice_id, l.track_id,
    CASE WHEN i.invoice_id IS NULL THEN 'no_invoice'
        WHEN c.customer_id IS NULL THEN 'no_customer'
        ELSE 'no_track' END AS reason,
    quantity * unit_price::DECIMAL(21, 2) AS amount
FROM invoice_lines l
LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN shop_customers c ON c.customer_id = i.customer_id
WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM (${sales}))

SELECT invoice_id, total AS recorded_total, count(invoice_line_id) AS line_count,
    coalesce(sum(quantity * unit_price::DECIMAL(21, 2)), 0) AS lines_total,
    total - lines_total AS difference
FROM (SELECT DISTINCT * FROM invoices)
LEFT JOIN (SELECT DISTINCT * FROM invoice_lines) USING (invoice_id)
GROUP BY invoice_id, total
HAVING total IS DISTINCT FROM lines_total

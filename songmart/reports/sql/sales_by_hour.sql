SELECT hours.hour, count(invoice_line_id) AS sale_count,
    count(DISTINCT invoice_id) AS invoice_count,
    count(DISTINCT invoice_id) FILTER (invoice_date::TIME < TIME '00:00:01') AS midnight_invoices,
    coalesce(sum(amount), 0) AS revenue
FROM range(24) hours(hour) LEFT JOIN (${sales}) ON hour(invoice_date) = hours.hour
GROUP BY ALL

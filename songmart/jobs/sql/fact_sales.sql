SELECT row_number() OVER (ORDER BY invoice_id, invoice_line_id) AS sales_id,
    quantity, unit_price, amount AS total, date_id, time_id, customer_id, employee_id,
    (SELECT min(address_id) FROM (${dim_addresses}) WHERE street = s.billing_address) AS address_id,
    track_id
FROM (${sales}) s
LEFT JOIN (${dim_date}) d ON d.date = invoice_date::DATE
LEFT JOIN (${dim_time}) t ON t.purchase_date = invoice_date::DATE AND t.hour = hour(invoice_date)
    AND t.minute = minute(invoice_date) AND t.second = second(invoice_date)

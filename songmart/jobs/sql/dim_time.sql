SELECT row_number() OVER (ORDER BY t) AS time_id, hour(t) AS hour, minute(t) AS minute,
    second(t) AS second, t::DATE AS purchase_date
FROM (SELECT DISTINCT date_trunc('second', invoice_date) AS t FROM invoices)

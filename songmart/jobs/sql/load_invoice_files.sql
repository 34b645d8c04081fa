SELECT file_no, line_no, try_cast(v[1] AS BIGINT) AS invoice_id,
    try_cast(v[2] AS BIGINT) AS customer_id, try_cast(v[3] AS TIMESTAMP) AS invoice_date,
    v[4] AS billing_address, v[5] AS billing_city, v[6] AS billing_state, v[7] AS billing_country,
    v[8] AS billing_postal_code, try_cast(v[9] AS DECIMAL(10, 2)) AS total
FROM (${checked_records})
WHERE file_kind = 'invoice' AND reason IS NULL

WITH records AS MATERIALIZED (${identified_records}),
firsts AS (FROM records WHERE is_first),
staff AS (
    SELECT id, split_part(v[8], ' ', 1) AS street, file_no FROM records WHERE file_kind = 'employee'
), sold AS (
    SELECT l.id AS invoice_line_id, i.id AS invoice_id, c.id AS customer_id, t.id AS track_id,
        greatest(l.file_no, i.file_no, c.file_no, t.file_no) AS delivery_no,
        try_cast(l.v[5] AS INTEGER) * try_cast(l.v[4] AS DECIMAL(21, 2)) AS total,
        try_cast(i.v[3] AS TIMESTAMP) AS sold_at, i.v[4] AS billing_address,
        try_cast(c.v[13] AS BIGINT) AS support_rep_id
    FROM firsts l
    JOIN firsts i ON i.file_kind = 'invoice' AND i.id = try_cast(l.v[2] AS BIGINT)
    JOIN firsts c ON c.file_kind = 'customer' AND c.id = try_cast(i.v[2] AS BIGINT)
    JOIN firsts t ON t.file_kind = 'track' AND t.id = try_cast(l.v[3] AS BIGINT)
    WHERE l.file_kind = 'invoiceline'
)
SELECT row_number() OVER (ORDER BY delivery_no, invoice_id, invoice_line_id) AS sales_id,
    invoice_line_id, delivery_no, customer_id, track_id, total, sold_at,
    (SELECT min(id) FROM staff WHERE id = support_rep_id AND file_no <= delivery_no) AS employee_id,
    (SELECT min(s.street) FROM staff s WHERE s.street = billing_address AND file_no <= delivery_no)
        AS street
FROM sold

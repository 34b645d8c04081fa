-- Each sale with the number of copies that the legacy joins made of it.
SELECT s.*,
    (SELECT count(*)::HUGEINT FROM invoice_lines WHERE invoice_line_id = s.invoice_line_id)
    * (SELECT count(*) FROM tracks WHERE track_id = s.track_id)
    * (SELECT count(*) FROM invoices WHERE invoice_id = s.invoice_id)
    * (SELECT count(*) FROM shop_customers WHERE customer_id = s.customer_id)
    * greatest(1, (SELECT count(*) FROM employees WHERE employee_id = s.employee_id))
    * greatest(1, (
        SELECT count(*) FROM employees WHERE split_part(address, ' ', 1) = s.billing_address))
    * greatest(1, (SELECT count(*) FROM invoices WHERE invoice_date::DATE = s.day))
    * greatest(1, (SELECT count(*) FROM invoices WHERE strftime(invoice_date, '%X') = s.clock))
    AS copies
FROM (SELECT *, invoice_date::DATE AS day, strftime(invoice_date, '%X') AS clock FROM (${sales})) s

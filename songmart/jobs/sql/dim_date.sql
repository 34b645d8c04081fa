SELECT row_number() OVER (ORDER BY d) AS date_id, d AS date, day(d) AS day, month(d) AS month,
    year(d) AS year, (year(d) + 99) // 100 AS century, year(d) // 10 AS decade,
    quarter(d) AS quarter
FROM (SELECT DISTINCT invoice_date::DATE AS d FROM invoices)

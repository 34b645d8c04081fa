SELECT level, date_trunc(level, invoice_date)::DATE AS period_start, count(*) AS sale_count,
    count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year', 'decade']) AS level FROM (${sales}))
WHERE invoice_date IS NOT NULL
GROUP BY ALL

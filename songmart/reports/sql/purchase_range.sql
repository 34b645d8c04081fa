SELECT count(*) AS customer_count, min(n) AS min_purchases,
    list(n ORDER BY n)[(count(*) + 1) // 2] AS median_purchases, max(n) AS max_purchases
FROM (SELECT count(*) AS n FROM (${sales}) GROUP BY customer_id)

SELECT CASE grouping(billing_state, billing_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'country' END AS level,
    billing_country, billing_state, billing_city, count(*) AS sale_count,
    count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
FROM (${sales})
GROUP BY billing_country, ROLLUP (billing_state, billing_city)

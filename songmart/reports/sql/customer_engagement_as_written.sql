SELECT customer_id, nationality, sum(copies)::DECIMAL(38, 0) AS total_purchases,
    sum(copies * amount) AS total_spending
FROM (${multiplied_sales})
GROUP BY ALL

SELECT customer_id, nationality, count(*) AS total_purchases, sum(amount) AS total_spending
FROM (${sales})
GROUP BY ALL

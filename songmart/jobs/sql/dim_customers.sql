SELECT DISTINCT customer_id, NULL::INTEGER AS customer_age, NULL::VARCHAR AS customer_gender,
    country AS customer_nationality
FROM shop_customers

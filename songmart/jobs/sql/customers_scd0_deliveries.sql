SELECT customer_id, NULL::INTEGER AS customer_age, NULL::VARCHAR AS customer_gender,
    country AS customer_nationality, file_no AS first_file_no
FROM (${load_customer_files})
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_no, line_no) = 1

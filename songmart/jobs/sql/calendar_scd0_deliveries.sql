WITH times AS (
    SELECT invoice_date AS invoice_time, min(file_no) AS first_file_no,
        min(min(file_no)) OVER (PARTITION BY invoice_date::DATE) AS first_file_of_day
    FROM (${load_invoice_files})
    WHERE invoice_date IS NOT NULL
    GROUP BY invoice_date
)
SELECT row_number() OVER (ORDER BY first_file_no, invoice_time) AS time_id, invoice_time,
    dense_rank() OVER (ORDER BY first_file_of_day, invoice_time::DATE) AS date_id, first_file_no
FROM times

SELECT customer_id, genre_id, count(*) AS sale_count,
    count(*) / sum(count(*)) OVER buyer AS share, count(*) OVER buyer AS genres_bought
FROM (${sales})
WHERE genre_id IS NOT NULL
GROUP BY customer_id, genre_id
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, genre_id) = 1

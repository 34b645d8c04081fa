SELECT row_number() OVER (ORDER BY sum(quantity) DESC, genre_name) AS position,
    genre_name AS genre, sum(quantity)::BIGINT AS total_sales
FROM (${sales})
WHERE genre_id IS NOT NULL
GROUP BY genre_name
QUALIFY position <= 10

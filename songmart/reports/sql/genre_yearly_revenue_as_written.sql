SELECT genre_name AS genre, year, sum(copies * amount) AS total_revenue
FROM (${multiplied_sales})
WHERE genre_id IS NOT NULL AND year IS NOT NULL
GROUP BY ALL

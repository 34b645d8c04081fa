SELECT genre_name AS genre, track_name AS track,
    sum(copies * quantity)::DECIMAL(38, 0) AS total_sales, sum(copies * amount) AS total_revenue
FROM (${multiplied_sales})
WHERE genre_id IS NOT NULL
GROUP BY ALL

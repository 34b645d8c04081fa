SELECT genre_name AS genre, track_name AS track, sum(quantity)::BIGINT AS total_sales,
    sum(amount) AS total_revenue
FROM (${sales})
WHERE genre_id IS NOT NULL
GROUP BY ALL

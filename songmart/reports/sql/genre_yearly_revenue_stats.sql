SELECT genre_name AS genre, year, sum(amount) AS total_revenue
FROM (${sales})
WHERE genre_id IS NOT NULL AND year IS NOT NULL
GROUP BY ALL

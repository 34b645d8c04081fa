SELECT genre_name AS genre,
    sum(amount) FILTER (year = 2021) AS revenue_2021,
    sum(amount) FILTER (year = 2022) AS revenue_2022,
    sum(amount) FILTER (year = 2023) AS revenue_2023,
    sum(amount) FILTER (year = 2024) AS revenue_2024,
    sum(amount) FILTER (year = 2025) AS revenue_2025
FROM (${sales})
WHERE genre_id IS NOT NULL AND year BETWEEN 2021 AND 2025
GROUP BY ALL

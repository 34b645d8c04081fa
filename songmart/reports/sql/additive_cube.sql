SELECT grouping(nationality, employee_id, genre_id, year) AS summed_over,
    nationality, employee_id, genre_id, year,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM (${sales})
GROUP BY CUBE (nationality, employee_id, genre_id, year)
HAVING count(*) > 0

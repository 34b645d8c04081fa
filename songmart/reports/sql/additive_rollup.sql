SELECT 2 - bit_count(grouping(year, media_type_id)) AS depth, year, media_type_id,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM (${sales})
GROUP BY ROLLUP (year, media_type_id)
HAVING count(*) > 0

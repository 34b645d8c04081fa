SELECT track_id, track_name, count(*) AS estimated_sales,
    (sum(count(*)) OVER ())::BIGINT AS all_sales
FROM (${sales})
GROUP BY track_id, track_name
QUALIFY 1000 * estimated_sales >= all_sales

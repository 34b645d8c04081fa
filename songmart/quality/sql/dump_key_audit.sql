WITH names AS (
    SELECT ['dim_date', 'dim_time', 'dim_customers', 'dim_employees', 'dim_addresses', 'dim_tracks']
        AS dimensions
), used AS (
    SELECT dimension, key, count(*) AS sales
    FROM (
        SELECT unnest(dimensions) AS dimension,
            unnest([date_id, time_id, customer_id, employee_id, address_id, track_id]) AS key
        FROM stored_fact_sales, names)
    GROUP BY ALL
), present AS (
    SELECT table_name AS dimension, row_key AS key, count(*) AS copies FROM stored_large_dims
    WHERE table_name IN ('dim_time', 'dim_customers', 'dim_tracks') GROUP BY ALL
    UNION ALL
    SELECT table_name, row_key, count(*) FROM stored_small_dims
    WHERE table_name IN ('dim_date', 'dim_employees', 'dim_addresses') GROUP BY ALL
)
SELECT dimension, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (sales IS NULL), 0)::BIGINT AS unused_rows,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(sum(sales) FILTER (key IS NULL), 0)::BIGINT AS sales_without_key,
    coalesce(sum(sales) FILTER (key IS NOT NULL AND copies IS NULL), 0)::BIGINT AS orphaned_sales
FROM (SELECT unnest(dimensions) AS dimension FROM names)
LEFT JOIN (FROM used FULL JOIN present USING (dimension, key)) USING (dimension)
GROUP BY dimension

SELECT 'genre_units' AS chart, genre AS label, NULL::INTEGER AS year,
    sum(total_sales)::DECIMAL(38, 2) AS value
FROM (${genre_track_sales_stats}) GROUP BY genre
UNION ALL SELECT 'employee_interactions', employee_id::VARCHAR, NULL, total_interactions
FROM (${employee_performance_stats})
UNION ALL SELECT 'customer_purchases', customer_id::VARCHAR, NULL, total_purchases
FROM (${customer_engagement_stats})
UNION ALL SELECT 'composer_tracks_sold', composer, NULL, total_tracks_sold
FROM (${composer_performance_stats})
UNION ALL SELECT 'composer_revenue', composer, NULL, total_revenue
FROM (${composer_performance_stats})
UNION ALL SELECT 'genre_year_revenue', genre, year, total_revenue
FROM (${genre_yearly_revenue_stats})

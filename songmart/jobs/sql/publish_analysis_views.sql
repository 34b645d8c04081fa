SELECT 'genre_track_sales_stats' AS view_name, count(*) AS row_count,
    coalesce(sum(total_revenue), 0) AS revenue
FROM (${genre_track_sales_stats})
UNION ALL SELECT 'employee_performance_stats', count(*), coalesce(sum(total_revenue), 0)
FROM (${employee_performance_stats})
UNION ALL SELECT 'customer_engagement_stats', count(*), coalesce(sum(total_spending), 0)
FROM (${customer_engagement_stats})
UNION ALL SELECT 'composer_performance_stats', count(*), coalesce(sum(total_revenue), 0)
FROM (${composer_performance_stats})
UNION ALL SELECT 'genre_yearly_revenue_stats', count(*), coalesce(sum(total_revenue), 0)
FROM (${genre_yearly_revenue_stats})

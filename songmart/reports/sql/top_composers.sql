SELECT row_number() OVER (ORDER BY total_revenue DESC, composer) AS position,
    composer, total_revenue, total_tracks_sold
FROM (${composer_performance_stats})
QUALIFY position <= 10

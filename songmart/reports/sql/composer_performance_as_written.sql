WITH totals AS (
    SELECT composer, sum(copies) AS sold, sum(copies * amount) AS revenue,
        sum(copies) FILTER (amount IS NOT NULL) AS priced
    FROM (${multiplied_sales})
    WHERE composer IS NOT NULL
    GROUP BY ALL
)
SELECT composer, sold::DECIMAL(38, 0) AS total_tracks_sold, revenue AS total_revenue,
    (sign(revenue) * ((abs(revenue * 200)::HUGEINT + priced) // (2 * priced)))::DECIMAL(36, 0)
        * 0.01 AS avg_revenue_per_track
FROM totals

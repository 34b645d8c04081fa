WITH totals AS (
    SELECT composer, count(*) AS sold, sum(amount) AS revenue, count(amount) AS priced
    FROM (${sales})
    WHERE composer IS NOT NULL
    GROUP BY ALL
)
SELECT composer, sold AS total_tracks_sold, revenue AS total_revenue,
    (sign(revenue) * ((abs(revenue * 200)::HUGEINT + priced) // (2 * priced)))::DECIMAL(36, 0)
        * 0.01 AS avg_revenue_per_track
FROM totals

WITH series AS (
    SELECT genre_id,
        unnest(range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (${dim_genres})
), months AS (
    SELECT series.*, coalesce(sum(amount), 0) AS revenue
    FROM series LEFT JOIN (${sales}) s
        ON s.genre_id = series.genre_id AND date_trunc('month', invoice_date) = month_start
    GROUP BY ALL
)
SELECT *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month_start), 0)::DOUBLE AS share,
    sum(revenue) OVER (history ROWS 2 PRECEDING) AS trailing_revenue,
    revenue - lag(revenue, 12) OVER history AS yearly_change
FROM months
WINDOW history AS (PARTITION BY genre_id ORDER BY month_start)

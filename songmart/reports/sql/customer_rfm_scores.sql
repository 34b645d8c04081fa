WITH buyers AS (
    SELECT customer_id, DATE '2026-01-01' - max(invoice_date)::DATE AS recency_days,
        count(DISTINCT invoice_id) AS invoice_count, coalesce(sum(amount), 0) AS spending
    FROM (${sales})
    WHERE year < 2026
    GROUP BY ALL
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER () AS m_score
FROM buyers

WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS baskets
    FROM (SELECT DISTINCT invoice_id, track_id FROM (${sales}))
)
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT invoice_id) FROM baskets) / (a.baskets * b.baskets) AS lift
FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
GROUP BY track_a, track_b, baskets_a, baskets_b
HAVING together >= 3

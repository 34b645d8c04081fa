WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, track_id FROM (${sales}))
    QUALIFY size >= 5
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_tracks,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM owned a JOIN owned b ON a.track_id = b.track_id AND a.customer_id < b.customer_id
GROUP BY customer_a, customer_b, a.size, b.size
HAVING 3 * shared_tracks >= a.size + b.size

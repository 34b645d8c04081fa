WITH sold AS (
    SELECT album_id, album_title, artist_id, artist_name,
        coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
    FROM (${sales}) JOIN (${dim_albums}) USING (album_id) JOIN (${dim_artist}) USING (artist_id)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY artist_id) AS artist_revenue,
    rank() OVER (PARTITION BY artist_id ORDER BY revenue DESC) AS album_rank
FROM sold

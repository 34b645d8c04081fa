WITH sold AS (
    SELECT genre_id, year, track_id, track_name, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (${sales})
    WHERE genre_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT genre_id, year,
    row_number() OVER (PARTITION BY genre_id, year ORDER BY units DESC, track_id) AS position,
    track_id, track_name, units
FROM sold
QUALIFY position <= 5
